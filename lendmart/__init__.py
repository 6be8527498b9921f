"""A sovereign-lending warehouse on Spark that builds a star schema and reports from loan statements and FX rates."""

__version__ = "0.1.0"
