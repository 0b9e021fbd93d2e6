"""Input data sources and output storage."""
