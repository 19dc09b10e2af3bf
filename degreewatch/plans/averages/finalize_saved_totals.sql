SELECT *, coalesce(temperature_sum // nullif(reading_count, 0), 0)::DOUBLE AS avg_temperature,
       avg_temperature > 23 AS is_alert
FROM last_saves
