"""Parquet storage with atomic commits: writes become visible only once they are complete."""
