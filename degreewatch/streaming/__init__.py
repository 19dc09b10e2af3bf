"""Structured Streaming jobs. Each stores its checkpoint and outputs in a single directory."""
