SELECT * EXCLUDE (temperature_sum) FROM all_windows
