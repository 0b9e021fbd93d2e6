"""Build the revenue and payers reports from the raw ledgers."""
