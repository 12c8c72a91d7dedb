"""Readers and writers for input tables, CSV files, the data lake, warehouse, data mart and relational databases."""
