"""Shared test helpers: row builders, table generators and result comparisons."""
