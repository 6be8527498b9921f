from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, length, lit

from lendmart.llm import sharding
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("count", [1, 8])
def test_shards_are_range_partitioned_and_size_balanced_despite_hot_key(
    spark, count, plan_of
):
    rng = Random(4)
    keys = [7 if i % 3 == 0 else rng.randrange(-900, 900) for i in range(20_000)]
    rows = [
        (key, tiebreaker, int(rng.lognormvariate(5, 1)))
        for tiebreaker, key in enumerate(keys)
    ]
    records_df = make_df(spark, "key int, tie int, size int", rows)
    sharded_df = sharding.assign_shards(
        records_df, count, col("key"), col("size"), col("tie")
    )
    shards = group_by_shard(sharded_df)
    assert [row[:3] for shard in range(count) for row in shards[shard]] == sorted(rows)
    mean_shard_size = sum(size for *_, size in rows) / count
    assert [
        sum(row.size for row in shard_rows) for shard_rows in shards.values()
    ] == pytest.approx([mean_shard_size] * count, rel=0.03)
    key_shard_pairs = {
        (row.key, shard)
        for shard, shard_rows in shards.items()
        for row in shard_rows
        if row.key != 7
    }
    assert len(key_shard_pairs) == len({key for key, _ in key_shard_pairs})
    assert "Python" not in plan_of(sharded_df)


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs_df = make_documents_df(
        spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(len(EDGE_CASE_TEXTS) - 1)] * 2
    )
    docs_df = with_conflicting_columns(docs_df, "row", "range", "position", "a.b")
    conflicting_df = with_conflicting_columns(docs_df, "SHARD")
    sharded_df = sharding.assign_shards(
        conflicting_df, 3, length("text"), sharding.text_size(), col("doc_id")
    )
    assert group_by_shard(sharded_df).keys() <= {0, 1, 2}
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).drop("shard", "slot")
    assert collect_sorted_rows(written_df, "*") == collect_sorted_rows(docs_df, "*")


def test_empty_input_returns_no_rows(spark):
    sharded_df = sharding.assign_shards(
        make_documents_df(spark, []), 8, lit(1), sharding.text_size(), col("doc_id")
    )
    assert sharded_df.collect() == []
