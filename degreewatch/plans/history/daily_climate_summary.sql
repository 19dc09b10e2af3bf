SELECT record_key, ts::DATE AS reading_date, count(*) AS reading_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, median(temperature::DOUBLE) AS median_temperature,
       avg(humidity) AS mean_humidity, count(*) FILTER (temperature > 23) AS hot_readings,
       count(DISTINCT hour(ts)) FILTER (temperature IS NOT NULL) AS covered_hours
FROM history GROUP BY ALL
