"""Machine learning models trained on trip data."""
