"""Holdout metrics and model registry reports for historical training runs."""
