"""Fuzzy matching of strings at edit distance 1, without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def one_edit_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Find string pairs that share a blocking key and differ by one inserted, deleted or substituted code point.

    Returns ``block_col``, ``text_a`` and ``text_b``, with ``text_a < text_b``. Each string is indexed by the
    prefix and suffix around every character and insertion point. Two strings share such a context only if
    they differ at just that position, so the join yields matches rather than candidates. Each context has
    at most one string per character of the alphabet, regardless of block size.
    """
    distinct_texts = (
        df.select(block_col, col(text_col).alias("_text")).dropna().distinct()
    )
    contexts = (
        distinct_texts.selectExpr("*", "explode(sequence(0, length(_text))) AS _at")
        .selectExpr("*", "explode(array(0, 1)) AS _skip")
        .filter("_at + _skip <= length(_text)")
        .selectExpr(
            block_col,
            "_text",
            "xxhash64(_at, left(_text, _at), substr(_text, _at + _skip + 1)) AS _context",
        )
    )
    return (
        contexts.withColumnRenamed("_text", "text_a")
        .join(
            contexts.withColumnRenamed("_text", "text_b").hint("merge"),
            [block_col, "_context"],
        )
        .filter("text_a < text_b AND levenshtein(text_a, text_b, 1) = 1")
        .select(block_col, "text_a", "text_b")
        .distinct()
    )
