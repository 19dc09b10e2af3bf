SELECT * EXCLUDE (window_end, is_alert) FROM live_windows
