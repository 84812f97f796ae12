"""Column expressions and executor-side helper functions."""
