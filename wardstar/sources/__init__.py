"""Schemas, readers, ingestion and sampling for the hospital's raw tables."""
