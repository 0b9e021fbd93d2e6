"""Spark jobs for payment KPI reports and for refreshing sheets with date headers."""
