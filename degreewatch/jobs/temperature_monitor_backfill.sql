SELECT * EXCLUDE (temperature_sum, is_alert) FROM live_windows WHERE is_alert
