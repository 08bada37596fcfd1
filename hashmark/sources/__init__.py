"""Schemas, readers and writers for landed datasets and exported files."""
