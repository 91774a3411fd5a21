"""Readmission prediction pipelines for hospital encounters."""
