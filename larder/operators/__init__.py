"""Operators Spark has no single built-in for: keep-one-row-per-key, size-checked lookups, sketches."""
