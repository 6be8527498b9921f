"""Batch pipelines for landing, staging and building the warehouse. ``jobs`` contains the runnable entry points."""
