"""Data quality checks. A check passes if it finds no violations."""
