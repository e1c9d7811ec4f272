"""Marketplace analytics on Spark: upload cleaning, warehouse loading, reporting, scoring and streaming metrics."""

__version__ = "0.1.0"
