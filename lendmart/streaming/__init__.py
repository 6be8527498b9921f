"""Streaming jobs that update tables incrementally as documents arrive.

A statement can be corrected years later, so these jobs avoid watermarks, which would drop late data. State
is stored in Parquet tables instead, and every micro-batch is idempotent: after an interruption, a stream
resumes from its checkpoint and each file takes effect exactly once.
"""
