WITH gaps AS (
    SELECT *, lead(temperature) OVER in_time AS next_temperature,
           date_diff('hour', hour_start, lead(hour_start) OVER in_time) AS hours
    FROM hourly WINDOW in_time AS (PARTITION BY record_key ORDER BY hour_start)
)
SELECT *, false AS is_filled FROM hourly
UNION ALL
SELECT record_key, hour_start + to_hours(step),
       (temperature * (hours - step) + next_temperature * step) / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps WHERE hours BETWEEN 2 AND 7)
