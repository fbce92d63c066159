"""Star schema table definitions, the transformations that populate them and their constraints."""
