"""Reusable DataFrame operators: grouping, picking, profiling, sketches."""
