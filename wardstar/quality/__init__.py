"""Read-only data quality checks for the raw tables, the fact loads and the date dimension."""
