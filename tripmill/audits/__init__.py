"""Data quality audits of the raw data and the effects of loading it."""
