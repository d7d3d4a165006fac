"""Jobs that ingest raw files and API pages into the data lake, raw tables and databases."""
