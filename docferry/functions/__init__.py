"""Column expressions: casts, text rendering, keys, JSON values and text matching."""
