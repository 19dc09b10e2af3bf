SELECT record_key, window_start, count(*) AS reading_count,
       (sum(temperature) // count(*))::DOUBLE AS avg_temperature, avg_temperature > 23 AS is_alert
FROM (SELECT DISTINCT record_key, window_start, ts, temperature, humidity
      FROM timed WHERE NOT is_late)
GROUP BY record_key, window_start
