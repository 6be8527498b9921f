"""Data sources: Parquet extracts, CSV reference lists and the JSON document landing zone."""
