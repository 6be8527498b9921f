"""Warehouse transformations. They take and return DataFrames, and perform no I/O."""
