"""Data quality checks for the ledgers and the reports derived from them."""
