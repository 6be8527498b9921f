"""Storage layer: Parquet tables, logs written per batch, and shared scratch space."""
