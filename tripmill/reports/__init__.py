"""Ad hoc queries and recurring reports on trip data."""
