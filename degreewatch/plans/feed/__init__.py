"""Feed reports: record processing, late data and sensor health."""
