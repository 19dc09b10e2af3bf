SELECT partition_id, record_offset, record_key, ts, temperature, humidity
FROM decoded WHERE reason IS NULL
