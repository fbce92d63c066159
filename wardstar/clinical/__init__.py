"""Clinical transfusion analyses over the raw tables, using the original source timestamps."""
