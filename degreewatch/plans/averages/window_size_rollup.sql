SELECT window_minutes, record_key, time_bucket(to_minutes(window_minutes), ts) AS window_start,
       count(*) AS reading_count,
       (sum(temperature) // count(*))::DOUBLE AS avg_temperature,
       (sum(humidity) // count(*))::DOUBLE AS avg_humidity,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg_temperature > 23 AS is_alert
FROM (SELECT *, unnest([1, 5, 15, 60]) AS window_minutes FROM readings)
GROUP BY 1, 2, 3
