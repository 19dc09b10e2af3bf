SELECT record_key, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS reading_count, (sum(temperature) // count(*))::DOUBLE AS avg_temperature
FROM (SELECT *, date_trunc('minute', ts) AS window_start,
             max(ts) OVER (PARTITION BY partition_id ORDER BY record_offset) AS clock
      FROM topic_records JOIN payloads USING (payload)
      WHERE reason IS NULL AND record_key IS NOT NULL)
WHERE clock < window_start + INTERVAL 2 MINUTE
GROUP BY record_key, window_start HAVING avg_temperature > 23
