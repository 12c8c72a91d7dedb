"""Incremental dimensional warehousing on Spark: loads daily data lake files into a published star schema."""

__version__ = "0.1.0"
