SELECT record_key, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS reading_count, (sum(temperature) // count(*))::DOUBLE AS avg_temperature,
       avg_temperature > 23 AS is_alert
FROM (SELECT record_key, temperature, window_start - to_minutes(unnest(range(5))) AS window_start
      FROM readings)
GROUP BY record_key, window_start
