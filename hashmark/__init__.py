"""Hashmark: a football lakehouse, cover-probability models and betting analytics on PySpark."""

__version__ = "0.1.0"
