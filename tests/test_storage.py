from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from lendmart.operators.latest import keep_latest
from lendmart.storage.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_scratch_dir,
)
from lendmart.storage.table import (
    BatchLog,
    MonthlyLog,
    SchemaMismatch,
    Table,
    TableSpec,
)
from tests.builders import (
    with_read_counter,
    make_df,
    collect_sorted_rows,
    fail_after_moves,
)

COLUMNS = {"key": "string", "day": "date", "version": "int"}
EXISTING_ROWS = [("a", "2024-01-05", 2), ("b", "2024-01-06", 2), ("c", "2024-02-01", 2)]


def rows(spark, *records):
    return make_df(spark, "key string, day date, version int", list(records))


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(
        spark,
        str(tmp_path / "schema" / "table"),
        TableSpec("", COLUMNS, partition_by="day"),
    )
    table.replace(rows(spark, *EXISTING_ROWS))
    return table


def test_replace_rejects_schema_mismatch(spark, table):
    with pytest.raises(
        SchemaMismatch, match="day is missing, declared date; version is bigint"
    ):
        table.replace(make_df(spark, "key string, version bigint", []))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(spark, table):
    february_files = set(Path(table.path, "period=2024-02-01").iterdir())
    updates = [("a", "2024-01-05", None), ("d", "2024-03-01", 1)]
    for _ in range(2):
        table.upsert(rows(spark, *updates), "key")
        assert collect_sorted_rows(table.read()) == [
            updates[0],
            *EXISTING_ROWS[1:],
            updates[1],
        ]
    assert set(Path(table.path, "period=2024-02-01").iterdir()) == february_files


def test_upsert_reads_target_values_once_and_preserves_unmatched_duplicates_and_nulls(
    spark, table, monkeypatch
):
    unmatched_rows = [
        EXISTING_ROWS[1],
        EXISTING_ROWS[1],
        ("y", None, None),
        (None, "2024-01-07", 1),
    ]
    table.replace(
        rows(spark, EXISTING_ROWS[0], EXISTING_ROWS[0], ("z", None, 1), *unmatched_rows)
    )
    target_df, read_counter = with_read_counter(table.read(), "version")
    updates = [("a", "2024-01-05", 3), ("z", None, 3), (None, "2024-01-07", 3)]
    with monkeypatch.context() as patch:
        patch.setattr(table, "read", lambda partitions: target_df)
        table.upsert(rows(spark), "key")
        table.upsert(rows(spark, *updates), "key")
    assert collect_sorted_rows(table.read()) == sorted(
        unmatched_rows + updates, key=repr
    )
    assert read_counter.value == 7


def test_upsert_with_precedence_keeps_highest_version(spark, table):
    table.upsert(
        rows(spark, ("a", "2024-01-05", 1), ("b", "2024-01-06", 3)), "key", ["version"]
    )
    assert collect_sorted_rows(table.read(), "key", "version") == [
        ("a", 2),
        ("b", 3),
        ("c", 2),
    ]


@pytest.mark.parametrize("moves", range(4))
def test_interrupted_upsert_can_be_retried_without_data_loss(
    spark, table, monkeypatch, moves
):
    updates = [("a", "2024-01-05", 3), ("c", "2024-02-01", 3)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_moves(patch, moves)
        table.upsert(rows(spark, *updates), "key")
    with pytest.raises(RuntimeError, match="hasn't finished"):
        table.read()
    table.upsert(rows(spark, *updates), "key")
    assert collect_sorted_rows(table.read()) == [
        updates[0],
        EXISTING_ROWS[1],
        updates[1],
    ]


def test_failed_replace_leaves_existing_table_readable(spark, table):
    failing_df = rows(spark, *EXISTING_ROWS).withColumn(
        "version", expr("IF(key = 'c', raise_error('disk full'), 9)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    assert table.exists() and collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_recover_completes_replace_interrupted_between_moves(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_moves(patch, 1)
        table.replace(rows(spark, EXISTING_ROWS[0]))
    table.recover()
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS[:1]


def test_null_dates_use_separate_partition(spark, table):
    for version in (1, 2):
        table.upsert(rows(spark, ("z", None, version)), "key")
    assert collect_sorted_rows(table.read()) == [*EXISTING_ROWS, ("z", None, 2)]
    assert table.periods() == [date(2024, 1, 1), date(2024, 2, 1)]


def test_replace_partitions_clears_partitions_with_no_new_rows(spark, table):
    table.replace_partitions(rows(spark, ("z", "2024-02-02", 1)), table.periods())
    assert collect_sorted_rows(table.read()) == [("z", "2024-02-02", 1)]
    assert collect_sorted_rows(table.read([date(2024, 1, 1), date(2030, 1, 1)])) == []


def test_unpartitioned_table_supports_partial_updates(spark, tmp_path):
    table = Table(spark, str(tmp_path / "schema" / "table"), TableSpec("", COLUMNS))
    assert table.read().dtypes == list(COLUMNS.items())
    for _ in range(2):
        table.add_missing(rows(spark, *EXISTING_ROWS, ("d", None, None)))
    table.replace_where(col("key") < "c", rows(spark, ("a", None, 9)))
    assert collect_sorted_rows(table.read()) == [
        ("a", None, 9),
        EXISTING_ROWS[2],
        ("d", None, None),
    ]


def test_uncommitted_append_does_not_create_duplicates(spark, tmp_path):
    table = Table(spark, str(tmp_path / "schema" / "table"), TableSpec("", COLUMNS))
    rows(spark, *EXISTING_ROWS).write.parquet(
        f"{table.path}/_temporary/0/task_1_0001_m_000000"
    )
    table.add_missing(rows(spark, *EXISTING_ROWS))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


def test_batch_log_replay_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), TableSpec("", COLUMNS))
    for stream, batch_id, row in [
        ("x", 0, EXISTING_ROWS[0]),
        ("x", 1, EXISTING_ROWS[1]),
        ("x", 1, EXISTING_ROWS[1]),
        ("y", 0, EXISTING_ROWS[2]),
    ]:
        log.write(rows(spark, row), stream, batch_id)
    assert collect_sorted_rows(log.read()) == EXISTING_ROWS


def test_monthly_log_compacts_partitions_and_preserves_batch_boundaries(
    spark, tmp_path
):
    spec = TableSpec("", COLUMNS, partition_by="day")
    january = [date(2024, 1, 1)]
    log = MonthlyLog(
        spark,
        str(tmp_path / "log"),
        spec,
        lambda df: keep_latest(df, ["key"], ["version"]),
        2,
    )
    for batch_id in range(7):
        log.append(rows(spark, ("a", "2024-01-05", batch_id)), batch_id, january)
    assert len(log.read().inputFiles()) <= 3
    assert max(collect_sorted_rows(log.read_before(6, january), "version")) == (5,)
    assert max(collect_sorted_rows(log.read(), "version")) == (6,)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(rows(spark, *EXISTING_ROWS), "rows")
    assert all(
        spark.conf.get(CHECKPOINT_DIR_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_dir(cluster_session)
