SELECT record_key, window_start, sum(temperature)::BIGINT AS temperature_sum,
       count(*) AS reading_count, (temperature_sum // reading_count)::DOUBLE AS avg_temperature
FROM (SELECT DISTINCT * FROM readings)
GROUP BY record_key, window_start
