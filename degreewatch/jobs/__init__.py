"""Idempotent batch jobs that maintain stored tables and can be rerun without double counting."""
