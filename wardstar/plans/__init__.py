"""Warehouse ETL: stage raw tables as a star schema, publish it and build its report."""
