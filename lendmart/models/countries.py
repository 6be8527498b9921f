"""Build the country reference table and look up country attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, try_variant_get, when

from lendmart.functions.json_values import parse_outline

# The region value that the country API assigns to groups of countries.
AGGREGATE_REGION = "Aggregates"

# Maps each output column to its JSON path in a country API entry.
_ENTRY_PATHS = {
    "country": "$.name",
    "country_code": "$.id",
    "iso2_code": "$.iso2Code",
    "region": "$.region.value",
    "income_group": "$.incomeLevel.value",
    "lending_type": "$.lendingType.value",
}
_IS_REGISTERED = "upper(iso2_code) = alpha_2"


def parse_page_entries(pages: DataFrame) -> DataFrame:
    """Parse country API pages of the form ``[paging, [entry, ...]]`` into one row per entry."""
    return (
        pages.select("file_name", parse_outline("body", "array<variant>"))
        .selectExpr(
            "file_name", "explode(try_cast(get(json, 1) AS array<variant>)) AS entry"
        )
        .select(
            "file_name",
            *(
                try_variant_get("entry", path, "string").alias(name)
                for name, path in _ENTRY_PATHS.items()
            ),
        )
    )


def country_list(
    entries: DataFrame,
    iso_countries: DataFrame,
    iso_currencies: DataFrame,
    overrides: DataFrame,
) -> DataFrame:
    """Return ISO-registered entries with their currency, using the override if present, else the numeric code match."""
    currency = when(
        ~col("region").eqNullSafe(AGGREGATE_REGION), coalesce("currency", "alpha_3")
    )
    return (
        entries.join(
            iso_countries.select("alpha_2", "numeric_code"), expr(_IS_REGISTERED)
        )
        .join(overrides, "iso2_code", "left")
        .join(iso_currencies, "numeric_code", "left")
        .select(*_ENTRY_PATHS, currency.alias("currency"))
    )


def find_unregistered_entries(
    entries: DataFrame, iso_countries: DataFrame
) -> DataFrame:
    """Return entries with no matching ISO country code, which ``country_list`` excludes."""
    return entries.join(iso_countries, expr(_IS_REGISTERED), "left_anti")


def with_country_attributes(
    df: DataFrame, countries: DataFrame, *attributes: str
) -> DataFrame:
    """Left join country attributes on ``country_code``; unmatched rows get nulls.

    Spark auto-broadcasts the lookup table based on its file size, which avoids a shuffle by country.
    """
    country_lookup = countries.select(
        col("iso2_code").alias("country_code"), *attributes
    )
    return df.join(country_lookup, "country_code", "left")
