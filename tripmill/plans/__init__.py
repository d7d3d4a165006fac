"""Data models implemented as pure DataFrame transformations."""
