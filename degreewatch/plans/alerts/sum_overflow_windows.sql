SELECT record_key, window_start, reading_count, temperature_sum, avg_temperature,
       (((temperature_sum + 2147483648) & 4294967295) - 2147483648)::INTEGER AS wrapped_sum,
       (wrapped_sum // reading_count)::DOUBLE AS wrapped_avg,
       is_alert <> (wrapped_avg > 23) AS alert_differs
FROM all_windows WHERE temperature_sum NOT BETWEEN -2147483648 AND 2147483647
