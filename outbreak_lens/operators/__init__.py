"""Reusable DataFrame operators: rankings, series frames, skew handling, joins, merges, sketches."""
