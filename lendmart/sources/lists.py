"""Manually maintained reference lists stored as CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from lendmart.sources.extracts import read_extract

# Quotes are escaped by doubling and whitespace is preserved. Only unquoted empty fields are null,
# since `NA` is a country code.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class ReferenceList:
    """Schema of an all-string reference list: its key column and each column's optional maximum length."""

    name: str
    key: str
    lengths: dict[str, int | None]

    @property
    def columns(self) -> dict[str, str]:
        return dict.fromkeys(self.lengths, "string")


COUNTRIES = ReferenceList(
    "countries",
    key="iso2_code",
    lengths={
        "country": 255,
        "country_code": 3,
        "iso2_code": 2,
        "region": 255,
        "income_group": 255,
        "lending_type": 255,
        "currency": 3,
    },
)
ECONOMIES = ReferenceList(
    "economies",
    key="code",
    lengths=dict.fromkeys(
        ["economy", "code", "region", "income_group", "lending_category"]
    ),
)


def read_reference_csv(
    spark: SparkSession, path: str, ref_list: ReferenceList
) -> DataFrame:
    """Read a reference list from CSV with LF or CRLF line endings. Fail on a header mismatch or malformed row."""
    return (
        spark.read.schema(
            ", ".join(
                f"{name} {data_type}" for name, data_type in ref_list.columns.items()
            )
        )
        .options(
            **_CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
        )
        # With the default nullValue, a quoted empty string would also be read as null.
        .option("nullValue", "\0")
        .csv(path)
    )


def load_reference_list(
    spark: SparkSession, ref_list: ReferenceList, data_dir: str, csv_path: str | None
) -> DataFrame:
    """Load a reference list from ``csv_path`` if given, otherwise from its extract."""
    return (
        read_reference_csv(spark, csv_path, ref_list)
        if csv_path
        else read_extract(spark, data_dir, ref_list.name)
    )


def write_reference_csv(
    df: DataFrame, path: str, ref_list: ReferenceList, line_sep: str = "\n"
) -> None:
    """Write a reference list as CSV with a header, sorted by key. The output directory must not already exist."""
    sorted_df = df.select(*ref_list.columns).orderBy(ref_list.key)
    sorted_df.write.options(**_CSV_OPTIONS, lineSep=line_sep).csv(path)


def overlong_values(df: DataFrame, ref_list: ReferenceList) -> DataFrame:
    """Return the values that exceed their column's maximum length."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(max_length).alias("max_length"),
            col(name).alias("value"),
        )
        for name, max_length in ref_list.lengths.items()
    ]
    return df.select(
        col(ref_list.key).alias("row_key"), inline(array(*column_structs))
    ).filter("length(value) > max_length")
