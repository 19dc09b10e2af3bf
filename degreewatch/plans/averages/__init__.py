"""Window averages: final values, changelogs, rollups and smoothing."""
