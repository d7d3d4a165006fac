"""Load, model, validate and stream taxi trip data with Spark."""

__version__ = "0.1.0"
