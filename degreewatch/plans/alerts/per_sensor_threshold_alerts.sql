SELECT * FROM (
    SELECT w.record_key, window_start, avg_temperature,
           coalesce(c.threshold, 23) AS threshold, change_id
    FROM all_windows AS w
    LEFT JOIN threshold_changes AS c
           ON c.record_key = w.record_key AND epoch_us(valid_from) <= epoch_us(window_start)
    QUALIFY row_number() OVER (PARTITION BY w.record_key, window_start
                               ORDER BY valid_from DESC, change_id DESC) = 1)
WHERE avg_temperature > threshold
