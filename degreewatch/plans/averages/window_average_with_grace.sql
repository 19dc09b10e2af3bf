SELECT * FROM live_windows
