SELECT partition_id, record_key, window_start, reading_count, record_offset, temperature_sum,
       avg_temperature, '===> AVERAGE TEMPERATURE = ' || avg_text AS line
FROM revisions
