SELECT site_id, window_start, count(*) AS reading_count, count(DISTINCT record_key) AS key_count,
       (sum(temperature) // count(*))::DOUBLE AS avg_temperature, avg_temperature > 23 AS is_alert
FROM readings LEFT JOIN sensors USING (record_key)
GROUP BY site_id, window_start
