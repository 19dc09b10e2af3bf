SELECT partition_id, record_offset, record_key, ts, payload, reason
FROM decoded WHERE reason IS NOT NULL
