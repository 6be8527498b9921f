"""Fuzzy matching of borrower names to find likely spelling variants."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from lendmart.functions.text import clean_name
from lendmart.operators.similarity import one_edit_pairs
from lendmart.storage.scratch import materialize


def find_name_matches(loans_df: DataFrame) -> DataFrame:
    """Return all pairs of borrower names in a country within edit distance 1, after normalizing case and spacing."""
    borrowers_df = loans_df.select("country_code", "borrower").dropna().distinct()
    names_df = materialize(
        borrowers_df.withColumn("clean", clean_name("borrower")), "names"
    )
    duplicates_df = (
        names_df.groupBy("country_code", "clean").count().filter("count > 1")
    )
    pairs_df = one_edit_pairs(names_df, "country_code", "clean").union(
        duplicates_df.select("country_code", "clean", "clean")
    )
    for side in ("a", "b"):
        pairs_df = pairs_df.join(
            names_df.toDF("country_code", side, f"text_{side}"),
            ["country_code", f"text_{side}"],
        )
    return pairs_df.filter("text_a != text_b OR a < b").select(
        "country_code",
        least("a", "b").alias("borrower_a"),
        greatest("a", "b").alias("borrower_b"),
        expr("int(text_a != text_b) AS edit_distance"),
    )
