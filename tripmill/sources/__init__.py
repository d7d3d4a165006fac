"""Readers for trip tables, monthly files, CSV archives, seeds and paginated APIs."""
