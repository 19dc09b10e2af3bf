"""Idempotent sinks: retrying a write after a failure does not create duplicates."""
