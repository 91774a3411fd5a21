"""Spark jobs for the life cycle of tabular machine-learning data."""

__version__ = "0.2.0"
