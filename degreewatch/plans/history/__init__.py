"""Long-term reports on historical readings from the sensors' onboard data loggers."""
