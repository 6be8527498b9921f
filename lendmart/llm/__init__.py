"""Text corpus preparation for language model training: filtering, deduplication, search, tokenization and layout.

Operators take and return DataFrames; ``jobs`` runs each on a directory of tables. Token ids are stored as binary
arrays of little-endian uint32, the format that training data loaders memory-map.
Nothing else in the library depends on this package.
"""
