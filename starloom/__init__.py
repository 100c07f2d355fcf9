"""Starloom builds a sales warehouse on Spark, from raw extracts to normalized tables to a star schema."""

__version__ = "0.1.0"
