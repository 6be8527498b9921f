import pytest

from lendmart.plans import jobs
from lendmart.sources.extracts import read_extract
from lendmart.sources.lists import (
    COUNTRIES,
    ECONOMIES,
    read_reference_csv,
    write_reference_csv,
)
from tests.builders import collect_sorted_rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "listing", [COUNTRIES, ECONOMIES], ids=lambda listing: listing.name
)
def test_reference_csv_round_trip(spark, awkward_dir, tmp_path, listing, line_end):
    original_df = read_extract(spark, awkward_dir, listing.name)
    write_reference_csv(original_df, str(tmp_path / "list"), listing, line_end)
    assert collect_sorted_rows(
        read_reference_csv(spark, str(tmp_path / "list"), listing)
    ) == collect_sorted_rows(original_df)


def test_read_reference_csv_handles_quotes_whitespace_and_nulls(spark, tmp_path):
    path = tmp_path / "economies.csv"
    path.write_bytes(
        b'economy,code,region,income_group,lending_category\r\n"Twin, ""The""",NA,North ,,\r\n'
    )
    assert collect_sorted_rows(read_reference_csv(spark, str(path), ECONOMIES)) == [
        ('Twin, "The"', "NA", "North ", None, None)
    ]


def test_read_reference_csv_rejects_header_mismatch(spark, tmp_path):
    path = tmp_path / "economies.csv"
    path.write_text(
        "code,economy,region,income_group,lending_category\nAAA,Aland,North,Low,IDA\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_reference_csv(spark, str(path), ECONOMIES).collect()


def test_country_dimension_matches_generated_country_list(
    spark, awkward_dir, tmp_path, warehouse
):
    csv_dir = str(tmp_path / "countries")
    countries_df = jobs.build_country_list(
        spark, awkward_dir, warehouse_dir=warehouse.root, csv_dir=csv_dir
    )
    assert collect_sorted_rows(
        warehouse.read("audit.skipped_country_entries"), "iso2_code"
    ) == [("Z9",), (None,), (None,)]
    dimension_df = jobs.dim_countries(spark, awkward_dir, countries_csv=csv_dir)
    assert collect_sorted_rows(dimension_df.drop("country_id")) == collect_sorted_rows(
        countries_df
    )


def test_values_over_max_length_are_audited_and_retained(spark, awkward_dir, warehouse):
    dimension_df = jobs.dim_countries(spark, awkward_dir, warehouse_dir=warehouse.root)
    assert ("DDDD", "NONE") in collect_sorted_rows(
        dimension_df, "country_code_alpha_3", "currency"
    )
    assert collect_sorted_rows(warehouse.read("audit.overlong_country_values")) == [
        ("DD", "country_code", 3, "DDDD"),
        ("DD", "currency", 3, "NONE"),
    ]
