SELECT partition_id, record_key, window_start, reading_count, record_offset, avg_temperature,
       CASE WHEN avg_temperature > 23 THEN 'raise' ELSE 'retract' END AS action
FROM revisions
QUALIFY (avg_temperature > 23) <> lag(avg_temperature > 23, 1, false) OVER (
            PARTITION BY partition_id, record_key, window_start ORDER BY reading_count)
