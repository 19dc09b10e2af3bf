SELECT min(partition_id) AS first_partition_id,
       first(record_offset ORDER BY partition_id, record_offset) AS first_offset,
       record_key, ts, count(DISTINCT (partition_id, record_offset)) AS copies
FROM records WHERE record_key IS NOT NULL
GROUP BY record_key, ts, payload HAVING copies > 1
