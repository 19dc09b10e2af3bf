"""Alert reports: windows that trigger alerts, missed alerts, and backtests of alternative rules."""
