"""Validate statement country codes against the country list, and reconcile the two reference lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    trim,
    when,
)

from lendmart.functions.text import clean_code


def unmatched_country_keys(loan_rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the country codes missing from the country list, with their names and a suggested correction."""
    valid_codes = countries.select("iso2_code")
    codes_by_name = countries.groupBy("country").agg(
        F.min("iso2_code").alias("namesake")
    )
    return (
        loan_rows.join(
            valid_codes, col("country_code") == col("iso2_code"), "left_anti"
        )
        .groupBy("country_code", "country")
        .agg(
            count("*").alias("row_count"),
            count_distinct("loan_number").alias("loan_count"),
            F.max("end_of_period").alias("last_period"),
        )
        .join(valid_codes, clean_code("country_code") == col("iso2_code"), "left")
        .join(codes_by_name, "country", "left")
        .select(
            "country_code",
            "country",
            "row_count",
            "loan_count",
            "last_period",
            coalesce("iso2_code", "namesake").alias("suggested_code"),
        )
    )


def reconcile_lists(countries: DataFrame, economies: DataFrame) -> DataFrame:
    """Compare the lists' membership and attributes by three-letter code, excluding aggregates (null region)."""
    presence = (
        when(isnull("code"), "countries_only")
        .when(isnull("iso2_code"), "economies_only")
        .otherwise("both")
    )

    def flag_mismatch(country_col: str, economy_col: str) -> Column:
        return when(
            presence == "both",
            ~trim(f"countries.{country_col}").eqNullSafe(
                trim(f"economies.{economy_col}")
            ),
        )

    individual_economies = economies.filter("region IS NOT NULL").alias("economies")
    return (
        countries.alias("countries")
        .join(individual_economies, col("country_code") == col("code"), "full")
        .select(
            coalesce("country_code", "code").alias("code"),
            "iso2_code",
            presence.alias("presence"),
            flag_mismatch("country", "economy").alias("name_differs"),
            flag_mismatch("region", "region").alias("region_differs"),
            flag_mismatch("income_group", "income_group").alias("income_differs"),
        )
    )
