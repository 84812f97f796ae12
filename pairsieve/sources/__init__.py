"""Readers and writers for input tables, text formats and crash-safe outputs."""
