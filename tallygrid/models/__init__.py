"""Buyer and revenue models. Feature engineering and training run in Spark; only coefficients are collected."""
