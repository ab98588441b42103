"""Batch job entry points that take locations, validate inputs and write tables."""
