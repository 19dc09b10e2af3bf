WITH led AS (
    SELECT *, max({'ts': ts, 'earliness': -record_offset}) OVER (
                  PARTITION BY partition_id ORDER BY record_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS leader
    FROM (SELECT DISTINCT partition_id, record_offset, record_key, ts, window_end FROM readings)
)
SELECT jump.partition_id, jump.record_offset, jump.record_key, jump.ts,
       (epoch_us(jump.ts) - epoch_us(jump.leader.ts)) // 1000 AS jump_ms,
       count(lost.record_key) AS late_count, count(DISTINCT lost.record_key) AS affected_keys
FROM led AS jump
LEFT JOIN (SELECT * FROM led WHERE window_end + INTERVAL 1 MINUTE <= leader.ts) AS lost
       ON lost.partition_id = jump.partition_id AND -lost.leader.earliness = jump.record_offset
WHERE jump.ts > jump.leader.ts + INTERVAL 1 MINUTE
GROUP BY ALL
