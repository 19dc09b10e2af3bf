SELECT partition_id, record_key, window_start, window_end, reading_count, record_offset,
       avg_temperature,
       '--> !!! HIGH TEMPERATURE !!! -- Average temperature is ' || avg_text || ', higher than 23°'
           AS message
FROM revisions WHERE avg_temperature > 23
