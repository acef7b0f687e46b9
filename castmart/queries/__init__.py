"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries use the library's default settings and cast decimal results to doubles. Those that write
data use a new directory in shared scratch space. Most have a plain SQL equivalent in ``sql/``,
which the tests use as a reference.
"""
