SELECT partition_id, record_offset, record_key, ts, temperature, window_start, window_end
FROM readings
