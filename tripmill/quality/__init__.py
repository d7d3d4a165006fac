"""Declarative data quality checks."""
