"""Data sources: stored tables, a message broker, and replays of stored records."""
