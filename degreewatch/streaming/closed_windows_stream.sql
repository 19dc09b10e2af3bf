SELECT partition_id, record_key, window_start, window_end, count(*) AS reading_count,
       (sum(temperature) // count(*))::DOUBLE AS avg_temperature
FROM (SELECT *, max(ts) OVER (PARTITION BY partition_id) AS last_clock FROM timed)
WHERE NOT is_late AND window_end + INTERVAL 1 MINUTE <= last_clock
GROUP BY ALL
