"""Starloom turns dated file exports into an audited star-schema warehouse, on Spark."""

__version__ = "0.1.0"
