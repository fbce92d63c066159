"""Star schema reports. Each reads a published warehouse or a star derived from raw tables."""
