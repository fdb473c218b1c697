"""Reusable keyed DataFrame operators: first-per-key, bounded broadcast, period series, windows, metrics."""
