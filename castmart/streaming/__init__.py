"""Structured Streaming jobs that incrementally update tables from CSV lines and readings."""
