"""Test that jobs minimize shuffles, scans and caching of wide rows and full documents, the most expensive data to move."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from lendmart.book import LoanBook
from lendmart.operators import joins, ranges
from lendmart.plans import build, staging
from lendmart.plans import jobs as plans
from lendmart.portfolios import IBRD
from lendmart.quality import jobs as quality
from lendmart.reports import jobs as reports
from lendmart.session import clone_session
from lendmart.sources.extracts import read_extract
from lendmart.storage.table import Table, TableSpec
from lendmart.streaming import jobs as streaming
from lendmart.streaming import raw_loader
from tests.builders import (
    with_read_counter,
    make_documents_df,
    make_df,
    month,
    collect_sorted_rows,
    make_statement,
    make_typed_record,
    write_extracts,
)
from tests.comparing import assert_matches_definition


@pytest.fixture
def shuffles_of(monkeypatch):
    """Return a function that counts the shuffles containing a column in the plans of all writes so far."""
    shuffled_columns = []
    original_parquet = DataFrameWriter.parquet

    def iter_shuffle_columns(plan) -> Iterator[list[str]]:
        if plan.nodeName() == "Exchange":
            yield re.findall(r"(\w+)#", plan.output().toString())
        for index in range(plan.children().size()):
            yield from iter_shuffle_columns(plan.children().apply(index))

    def parquet_spy(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan()
        shuffled_columns.extend(
            list(
                iter_shuffle_columns(
                    plan.executedPlan()
                    if plan.nodeName() == "AdaptiveSparkPlan"
                    else plan
                )
            )
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return lambda column: sum(column in columns for columns in shuffled_columns)


@pytest.fixture
def shuffled_terms(monkeypatch) -> list[int]:
    """Record the input row count of each shuffle of loan terms across all writes. Requires AQE to be disabled."""
    row_counts = []
    original_parquet = DataFrameWriter.parquet

    def count_shuffled_rows(plan) -> None:
        if (
            plan.nodeName() == "Exchange"
            and "project_name#" in plan.output().toString()
        ):
            row_counts.append(plan.child().execute().count())
        for index in range(plan.children().size()):
            count_shuffled_rows(plan.children().apply(index))

    def parquet_spy(writer, path):
        count_shuffled_rows(writer._df._jdf.queryExecution().executedPlan())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return row_counts


@pytest.fixture
def cached_columns(spark, monkeypatch) -> set[str]:
    """Record the column names of every DataFrame persisted during the test."""
    columns = set()
    dataframe_cls = type(spark.range(0))
    original_persist = dataframe_cls.persist

    def persist_spy(df):
        columns.update(df.columns)
        return original_persist(df)

    monkeypatch.setattr(dataframe_cls, "persist", persist_spy)
    return columns


def test_select_rows_by_key_returns_one_row_per_matching_key(spark):
    df = make_df(
        spark,
        "key string, value int",
        [("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3)],
    )
    keys_df = make_df(spark, "key string, note int", [("a", None), ("c", 8), (None, 9)])
    assert collect_sorted_rows(
        ranges.select_rows_by_key(df, keys_df, ["key"]), "value", "key", "note"
    ) == [(1, "a", None), (3, None, 9)]


def test_range_partition_count_scales_with_row_count(spark):
    assert (
        ranges.partition_into_ranges(
            spark.range(1000), 20 * ranges.ROWS_PER_RANGE, ["id"]
        ).rdd.getNumPartitions()
        == 20
    )


@pytest.mark.parametrize(("most_groups", "passes"), [(3, 1), (2, 2)])
def test_select_rows_by_key_scans_once_unless_group_limit_is_exceeded(
    spark, monkeypatch, most_groups, passes
):
    monkeypatch.setattr(ranges, "MOST_GROUPS", most_groups)
    rows = [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", None, 2),
        ("b", 1, 3),
        (None, None, None),
        (None, None, None),
    ]
    df, read_counter = with_read_counter(
        make_df(spark, "kind string, key int, value int", rows), "value"
    )
    keys_df = make_df(
        spark, "kind string, key int", [("a", 1), ("a", None), ("c", 1), (None, None)]
    )
    assert collect_sorted_rows(
        ranges.select_rows_by_key(df, keys_df, ["kind", "key"])
    ) == [rows[0], rows[2], rows[4]]
    assert read_counter.value == passes * len(rows)
    assert (
        collect_sorted_rows(
            ranges.select_rows_by_key(df.limit(0), keys_df, ["kind", "key"])
        )
        == []
    )


def test_range_partitions_are_balanced_and_span_few_groups_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 2000)
    df = spark.range(40_000).selectExpr(
        "IF(id % 2 = 0, NULL, id % 60) AS kind", "IF(id % 4 = 0, 0, id) AS key", "id"
    )
    group_sizes = ranges.group_sizes(df, "kind")
    partitioned_df = ranges.partition_into_ranges(
        df, group_sizes.total(), df.columns, group_sizes
    ).withColumn("task", spark_partition_id())
    partition_stats = (
        partitioned_df.groupBy("task")
        .agg(count("*").alias("rows"), count_distinct("kind").alias("kinds"))
        .collect()
    )
    assert len(partition_stats) == 20
    assert (
        max(stats.rows for stats in partition_stats) < 2200
        and max(stats.kinds for stats in partition_stats) <= 5
    )


def test_prefilter_keeps_each_matching_row_exactly_once(spark):
    df = make_df(
        spark,
        "key string, value int",
        [("a", 1), ("a", 1), ("a", 2), ("b", 3), (None, 4)],
    )
    keys_df = make_df(spark, "name string", [("a",), ("a",), ("c",), (None,)])
    assert collect_sorted_rows(joins.screened(df, col("key"), keys_df)) == [
        ("a", 1),
        ("a", 1),
        ("a", 2),
        (None, 4),
    ]


def test_undersized_prefilter_has_false_positive_keys_but_no_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 4)
    df = spark.range(2000).selectExpr("id % 1000 AS key")
    counts_by_key = dict(
        joins.screened(df, col("key"), spark.range(100))
        .groupBy("key")
        .count()
        .collect()
    )
    assert set(range(100)) < set(counts_by_key) < set(range(1000))
    assert set(counts_by_key.values()) == {2}


def test_loan_history_shuffles_full_records_once(spark, awkward_dir, shuffles_of):
    plans.loan_history(spark, awkward_dir)
    assert shuffles_of("disbursed_amount_usd") == 1


def test_fact_loan_balances_shuffles_amounts_once_without_hashed_keys(
    spark, awkward_dir, shuffles_of
):
    plans.fact_loan_balances(spark, awkward_dir)
    assert (shuffles_of("disbursed_amount_usd"), shuffles_of("loan_date_id")) == (1, 0)


def test_backfill_shuffles_full_records_once(
    spark, awkward_dir, warehouse, shuffles_of
):
    staging.backfill(warehouse, IBRD, read_extract(spark, awkward_dir, IBRD.extract))
    assert (shuffles_of("disbursed_amount_usd"), shuffles_of("loan_snapshot_id")) == (
        1,
        0,
    )


def test_upsert_too_large_to_broadcast_shuffles_once(spark, tmp_path, shuffles_of):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spec = TableSpec(
        "", dict(version="int", key="string", day="date"), partition_by="day"
    )
    table = Table(session, str(tmp_path / "schema" / "table"), spec)
    schema = "version int, key string, day date"
    table.replace(
        make_df(session, schema, [(1, "a", None), (2, "b", None), (3, None, None)])
    )
    shuffles_before = shuffles_of("version")
    table.upsert(make_df(session, schema, [(4, "a", None), (5, None, None)]), "key")
    assert shuffles_of("version") - shuffles_before == 1
    assert collect_sorted_rows(table.read(), "version", "key") == [
        (2, "b"),
        (3, None),
        (4, "a"),
        (5, None),
    ]


def test_mart_rebuild_shuffles_staged_records_once(
    spark, awkward_dir, warehouse, shuffles_of
):
    staging.backfill(warehouse, IBRD, read_extract(spark, awkward_dir, IBRD.extract))
    shuffles_before = shuffles_of("disbursed_amount_usd")
    build.build_loan_marts(warehouse)
    assert shuffles_of("disbursed_amount_usd") - shuffles_before == 1


def test_key_checks_build_marts_with_one_record_shuffle(
    spark, awkward_dir, shuffles_of
):
    quality.mart_key_checks(spark, awkward_dir)
    assert (shuffles_of("disbursed_amount_usd"), shuffles_of("loan_date_id")) == (1, 0)


def test_borrower_positions_builds_marts_with_one_record_shuffle(
    spark, awkward_dir, shuffles_of
):
    reports.borrower_positions(spark, awkward_dir)
    assert (shuffles_of("disbursed_amount_usd"), shuffles_of("loan_date_id")) == (1, 0)


@pytest.mark.parametrize("job", [reports.borrower_positions, quality.mart_key_checks])
def test_temporary_marts_do_not_shuffle_historical_loan_terms(
    spark, tmp_path, shuffled_terms, job
):
    loan_count, snapshot_count = 10, 12
    records = [
        make_typed_record(
            IBRD,
            month(month_index),
            end_of_period=month(month_index),
            loan_number=f"L{loan_index}",
            loan_type="FSL",
        )
        for loan_index in range(loan_count)
        for month_index in range(snapshot_count)
    ]
    session = clone_session(spark, {"spark.sql.adaptive.enabled": "false"})
    job(session, write_extracts(tmp_path, ibrd_records=records))
    assert max(shuffled_terms) == loan_count


@pytest.mark.parametrize("words", [1, joins.BROADCAST_ROWS])
def test_temporary_marts_match_definitions_regardless_of_prefilter_size(
    spark, awkward_dir, monkeypatch, words
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", words)
    mart_names = ("dim_loans", "fact_loan_balances", "dim_borrowers")
    for name, df in zip(
        mart_names, LoanBook(spark, awkward_dir).stored_marts(*mart_names), strict=True
    ):
        assert assert_matches_definition(df, name, awkward_dir)


def test_raw_loader_does_not_cache_json_text_and_cleans_up_spool(
    spark, awkward_dir, warehouse, cached_columns
):
    assert streaming.ingest_raw_documents(
        spark, awkward_dir, warehouse_dir=warehouse.root
    ).count()
    assert "object_key" in cached_columns and "jsontext" not in cached_columns
    assert list(Path(warehouse.root, "_spool").iterdir()) == []


def test_raw_loader_scans_spool_only_for_writes(spark, warehouse, monkeypatch):
    read_counts = []
    original_spooled = warehouse.spooled

    @contextmanager
    def spooled_spy(df):
        with original_spooled(df) as spooled_df:
            spooled_df, read_counter = with_read_counter(spooled_df, "status")
            yield spooled_df
            read_counts.append(read_counter.value)

    monkeypatch.setattr(warehouse, "spooled", spooled_spy)
    statement = make_statement(IBRD, "2025-01-10", "2025-01-11")
    for batch_id, batch in enumerate([[statement, statement], [statement], []]):
        raw_loader.load_batch(
            warehouse, "statements", make_documents_df(spark, *batch), batch_id
        )
    for table_name in (raw_loader.LOAD_AUDIT_TABLE, "raw.ibrd_documents"):
        assert collect_sorted_rows(warehouse.read(table_name), "object_key") == [
            (statement["object_key"],)
        ]
    assert not warehouse.holds("raw.ida_documents")
    assert read_counts == [2, 0, 0]


def test_land_loan_files_does_not_cache_file_bodies(spark, awkward_dir, cached_columns):
    assert plans.land_loan_files(spark, awkward_dir).count()
    assert cached_columns and "body" not in cached_columns
