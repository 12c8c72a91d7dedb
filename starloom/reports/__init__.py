"""Analytical reports on the star schema. Each sale is counted exactly once unless a report states otherwise."""
