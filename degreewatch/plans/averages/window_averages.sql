SELECT * EXCLUDE (is_alert), temperature_sum / reading_count AS mean_temperature FROM all_windows
