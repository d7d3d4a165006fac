"""Sinks for Parquet tables, catalog objects and databases, plus table merge strategies."""
