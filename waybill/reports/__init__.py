"""Delivery analytics. Each report takes a lake root or raw data directory and returns a DataFrame."""
