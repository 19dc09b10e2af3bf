WITH last_fixes AS (
    SELECT * FROM payload_fixes
    QUALIFY fix_id = max(fix_id) OVER (PARTITION BY partition_id, record_offset)
),
fixed AS (
    SELECT record_key, date_trunc('minute', ts) AS window_start,
           CASE WHEN fix_id IS NULL THEN records.payload ELSE last_fixes.payload END AS payload
    FROM records LEFT JOIN last_fixes USING (partition_id, record_offset)
),
fixed_windows AS (
    SELECT record_key, window_start, sum(temperature) AS total, count(*) AS n
    FROM fixed JOIN payloads USING (payload)
    WHERE reason IS NULL AND record_key IS NOT NULL GROUP BY ALL
)
SELECT record_key, window_start,
       coalesce(reading_count, 0) AS old_count, coalesce(n, 0) AS new_count,
       avg_temperature AS old_avg, (total // n)::DOUBLE AS new_avg,
       coalesce(new_avg > 23, false) AS is_alert
FROM all_windows FULL JOIN fixed_windows USING (record_key, window_start)
WHERE temperature_sum IS DISTINCT FROM total OR reading_count IS DISTINCT FROM n
