"""Compare operators with brute-force results on small inputs, using thresholds low enough to cover every code path."""

import statistics
from datetime import date, timedelta
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, year

from lendmart.operators.asof import AsOfIndex
from lendmart.operators.correlation import series_correlations
from lendmart.operators.days import with_date_bounds
from lendmart.operators.graph import connected_components, shortest_paths
from lendmart.operators.latest import keep_latest
from lendmart.operators.ranks import percentile, value_ranks
from lendmart.operators.salting import salted_lookup, with_group_totals
from lendmart.operators.similarity import one_edit_pairs
from tests.builders import make_df, collect_sorted_rows
from tests.comparing import assert_same_rows


def compute_hop_distances(start, edges) -> dict:
    hops, frontier = {start: 0}, [start]
    for node in frontier:
        for target in {
            target for source, target in edges if source == node
        } - hops.keys():
            hops[target] = hops[node] + 1
            frontier.append(target)
    return hops


def test_keep_latest_groups_null_keys_and_sorts_nulls_lowest(spark):
    df = make_df(
        spark,
        "key string, a int, b int",
        [("x", None, 9), ("x", 1, 1), ("x", 1, 2), *[(None, None, 3)] * 2],
    )
    assert collect_sorted_rows(keep_latest(df, ["key"], ["a", "b"])) == [
        ("x", 1, 2),
        (None, None, 3),
    ]


def test_date_bounds_include_filtered_out_rows(spark):
    df = make_df(
        spark, "day date", [("2020-01-01",), ("2021-01-01",), ("2022-01-01",), (None,)]
    )
    assert collect_sorted_rows(with_date_bounds(df, "day", year("day") == 2021)) == [
        ("2021-01-01", "2020-01-01", "2022-01-01")
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100, 10_000])
def test_as_of_lookup(spark, broadcast_rows):
    rng = Random(2)
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(500)]
    series = [
        (key, day, rng.randrange(99))
        for key in "ab"
        for day in rng.sample(days[40:400], 12)
    ]
    probes = list(product(["a", "b", "unknown", None], [*days, None, date.max]))

    def get_value_as_of(key, day):
        return max(
            (
                entry[1:]
                for entry in series
                if entry[0] == key and day and entry[1] <= day
            ),
            default=[0, None],
        )[1]

    index = AsOfIndex(
        make_df(spark, "key string, day date, value int", series),
        "key",
        "day",
        broadcast_rows,
    )
    result_df = index.look_up(
        make_df(spark, "key string, day date", probes), "key", col("day"), held="value"
    )
    assert_same_rows(
        result_df.collect(), [(*probe, get_value_as_of(*probe)) for probe in probes]
    )


def test_ranks_and_percentiles(spark):
    rng = Random(3)
    groups = {
        "spread": [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 9) for _ in range(300)]
        + [0.0, 5e-324, 1e300],
        "dense": [1 + rng.randrange(40) * 1e-9 for _ in range(200)],
        None: [7.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    ranked_df = value_ranks(
        make_df(spark, "name string, value double", rows), ["name"], "value"
    )
    assert_same_rows(
        ranked_df.select("name", "value", "ties", "below", "group_size").collect(),
        [
            (
                group,
                value,
                values.count(value),
                sorted(values).index(value),
                len(values),
            )
            for group, values in groups.items()
            for value in set(values)
        ],
    )
    assert_same_rows(
        ranked_df.groupBy("name")
        .agg(percentile("value", 0.5), percentile("value", 0.9))
        .collect(),
        [(group, *np.percentile(values, [50, 90])) for group, values in groups.items()],
    )


def test_salting_does_not_drop_or_duplicate_rows(spark):
    rows = [
        ("hot" if number % 3 else f"key {number % 30}", number)
        for number in range(3000)
    ]
    keys = [key for key, _ in rows]
    skewed_df = make_df(spark, "key string, number int", rows)
    counts_df = with_group_totals(skewed_df, "key", "number", count("*").alias("size"))
    assert_same_rows(counts_df.collect(), [(*row, keys.count(row[0])) for row in rows])
    joined_df = salted_lookup(
        skewed_df,
        make_df(spark, "key string, value int", [("hot", 1), ("other", 2)]),
        "key",
        "number",
    )
    assert_same_rows(
        joined_df.collect(), [(*row, 1 if row[0] == "hot" else None) for row in rows]
    )


def test_connected_components(spark):
    rng = Random(4)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((100, leaf) for leaf in range(101, 140)),
        *((rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(45)),
        *[(300, 301), (301, 300), (302, 302)],
    ]
    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    result_rows = connected_components(
        make_df(spark, "source int, target int", edges)
    ).collect()
    assert sorted(node for node, _ in result_rows) == sorted(
        {node for node, _ in undirected_edges}
    )
    for component in {component for _, component in result_rows}:
        assert {
            node for node, label in result_rows if label == component
        } == compute_hop_distances(component, undirected_edges).keys()


def test_shortest_paths(spark):
    edges = [
        *((node, (node + 1) % 11) for node in range(11)),
        (2, 5),
        (9, 20),
        (21, 21),
    ]
    assert_same_rows(
        shortest_paths(make_df(spark, "source int, target int", edges)).collect(),
        [
            (start, *node_distance)
            for start in range(22)
            for node_distance in compute_hop_distances(start, edges).items()
            if node_distance[1]
        ],
    )


def test_one_edit_pairs(spark):
    alphabet = "ab\N{EARTH GLOBE EUROPE-AFRICA}"
    texts = sorted(
        "".join(letters)
        for length in range(5)
        for letters in product(alphabet, repeat=length)
    )

    def generate_single_edits(text: str) -> set[str]:
        edits = product(range(len(text) + 1), [*alphabet, ""], [0, 1])
        return {
            text[:position] + letter + text[position + delete_count :]
            for position, letter, delete_count in edits
        }

    unmatched_rows = [(2, "a"), (1, None), (None, "a")]
    df = make_df(
        spark,
        "block int, text string",
        [(1, text) for text in texts * 2] + unmatched_rows,
    )
    assert_same_rows(
        one_edit_pairs(df, "block", "text").collect(),
        [(1, a, b) for a, b in combinations(texts, 2) if b in generate_single_edits(a)],
    )


@pytest.mark.parametrize("block_size", [3, 100])
def test_series_correlations(spark, block_size):
    rng = Random(5)
    series = {
        f"s{n}": {time: rng.gauss(0, 1) for time in rng.sample(range(30), 6 + 3 * n)}
        for n in range(8)
    }
    series["flat"] = dict.fromkeys(range(30), 0.1) | {99: 5.0}
    series["steady"] = {time: 0.1 + rng.gauss(0, 1e-6) for time in range(30)}
    expected = []
    for a, b in combinations(sorted(series), 2):
        x, y = (
            [series[name][time] for time in sorted(series[a].keys() & series[b].keys())]
            for name in (a, b)
        )
        if len(x) >= 5:
            expected.append(
                (
                    a,
                    b,
                    len(x),
                    statistics.correlation(x, y) if len(set(x)) > 1 else None,
                )
            )
    rows = [
        (name, *point) for name, points in series.items() for point in points.items()
    ]
    points_df = make_df(spark, "name string, time int, value double", rows)
    assert_same_rows(
        series_correlations(
            points_df, "name", ["time"], "value", 5, block_size
        ).collect(),
        expected,
    )
