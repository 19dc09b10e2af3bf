"""Models trained on sensor readings and evaluated on held-out data."""
