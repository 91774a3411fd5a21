"""Penguin species classification from body measurements."""
