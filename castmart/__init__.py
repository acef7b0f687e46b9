"""Ranked, validated and report-ready data marts of film-industry people, built with PySpark."""

__version__ = "0.1.0"
