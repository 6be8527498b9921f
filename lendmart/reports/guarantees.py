"""Ultimate-risk exposure and guarantee chains. Both reports expect a single month's balances."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, nullif

from lendmart.functions.money import TOTAL_TYPE, total
from lendmart.operators.graph import shortest_paths
from lendmart.storage.scratch import materialize


def guarantor_exposure(balances: DataFrame) -> DataFrame:
    """Compute each country's ultimate exposure: direct debt, less guarantees received, plus guarantees given."""
    debt_by_guarantor = (
        balances.filter("country_code IS NOT NULL")
        .groupBy(
            "country_code",
            nullif("guarantor_country_code", "country_code").alias("backer"),
        )
        .agg(total("borrowers_obligation_usd").alias("debt"))
    )
    legs = debt_by_guarantor.selectExpr("""stack(2,
               country_code, debt, nvl2(backer, debt, NULL), NULL,
               backer, NULL, NULL, debt
           ) AS (country_code, direct, transferred_out, transferred_in)""")
    return (
        legs.filter("country_code IS NOT NULL")
        .groupBy("country_code")
        .agg(
            *(
                total(leg).alias(f"{leg}_usd")
                for leg in ("direct", "transferred_out", "transferred_in")
            )
        )
        .withColumn(
            "ultimate_usd",
            expr("direct_usd - transferred_out_usd + transferred_in_usd").cast(
                TOTAL_TYPE
            ),
        )
    )


def guarantee_chains(balances: DataFrame) -> DataFrame:
    """Return each country's direct and transitive guarantor countries, with the shortest hop count to each."""
    edges = materialize(
        balances.filter(
            "borrowers_obligation_usd > 0 AND country_code != guarantor_country_code"
        )
        .groupBy(
            col("country_code").alias("source"),
            col("guarantor_country_code").alias("target"),
        )
        .agg(total("borrowers_obligation_usd").alias("direct_usd")),
        "guarantees",
    )
    paths = shortest_paths(edges)
    reversed_paths = paths.selectExpr(
        "target AS source", "source AS target", "true AS is_mutual"
    )
    return (
        paths.join(reversed_paths, ["source", "target"], "left")
        .join(edges, ["source", "target"], "left")
        .selectExpr(
            "source AS country_code",
            "target AS backer_code",
            "hops",
            "is_mutual IS NOT NULL AS is_mutual",
            f"CAST(coalesce(direct_usd, 0) AS {TOTAL_TYPE}) AS direct_usd",
        )
    )
