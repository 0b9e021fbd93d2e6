"""Analyst-maintained SQL reports and the requests to run them."""
