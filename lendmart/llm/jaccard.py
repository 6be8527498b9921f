"""Exact n-gram Jaccard self-join using prefix filtering with multiple global orderings (Rong et al., 2013).

1. Collapse documents with identical shingle sets into a single node.
2. Order shingles by hash, which needs no corpus statistics, and keep only nodes that share enough prefix tokens with
   other nodes. This prunes most of a corpus while shuffling only a third of its shingles.
3. Sort the remaining sets' tokens by ascending corpus frequency and partition similar sets into size-bounded tiles.
4. Probe the tiles that share a prefix token with each node. Within a tile, ``prefix_filters`` intersects the
   candidates from additional orderings and verifies the remaining pairs.

Only connected components are needed, so probing runs in two passes. First, each node probes its own tile and one tile
per prefix token, which connects a near-duplicate cluster of any size in linear time. Then only nodes still disconnected
from others with the same token probe all of its tiles. This finds every connection without all-pairs comparison.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from lendmart.llm import arrays
from lendmart.llm.prefix_filters import min_overlap, find_spanning_edges
from lendmart.llm.shingles import compute_shingle_sets
from lendmart.llm.steps import store, store_with_count, store_with_metrics
from lendmart.llm.workers import text_or_empty, with_computed_columns
from lendmart.operators.graph import connected_components
from lendmart.operators.joins import broadcast_if_small, null_safe_join
from lendmart.operators.salting import salted_lookup, with_group_totals

# Composite key that distinguishes rows even when doc_id is null or duplicated.
_ROW_KEY = ["doc_id", "text_hash"]
# The first filter extends each prefix by the minimum overlap divided by this, and requires that many shared tokens.
_PREFIX_EXTENSION = 8
# Fixed per-set overhead, in tokens, which limits the number of small sets in a tile.
_SET_OVERHEAD = 64


def find_jaccard_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    random_orders: int = 2,
    tile_tokens: int = 1 << 17,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``text_hash`` for each row.

    Each document is represented by the ``width``-word shingles of its full ``text``; see ``compute_shingle_sets``. Two
    documents are linked if their Jaccard similarity is at least ``percent`` / 100. Shingles are compared by 64-bit
    hash. ``random_orders`` and ``tile_tokens`` affect performance only.

    Null texts and texts without words are never linked. Duplicate rows are preserved. Rows with a null id are linked
    normally, and a component containing only null ids has a null ``component_id``. Empty input returns no rows, and
    other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "The width must be positive, and the percentage between 1 and 100."
        )
    texts = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), text_or_empty().alias("text")
    )
    schema = "size long, digest binary, prefix array<long>, most_unshared long"
    profiled = with_computed_columns(
        texts,
        col("text"),
        partial(_compute_set_profiles, width=width, percent=percent),
        schema,
    )
    profiles = store(
        profiled.drop("text").withColumn("node", monotonically_increasing_id()),
        "shingle-profiles",
    )

    min_id_aggs = F.min("node").alias("node"), F.min("doc_id").alias("first_id")
    digest_groups = (
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(*min_id_aggs, count("*").alias("copies"))
    )
    digest_groups = store(digest_groups, "classes")
    sets = _materialize_shingle_sets(
        texts, _filter_candidate_sets(profiles, digest_groups), width
    )
    components = _find_set_components(
        _assign_tiles(sets, percent, tile_tokens), percent, random_orders, tile_tokens
    )

    duplicate_groups = (
        digest_groups.join(components, "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "node"))
    )
    labelled = with_group_totals(
        duplicate_groups, "component", "node", F.min("first_id").alias("component_id")
    )
    return profiles.join(
        store(labelled.select("digest", "component_id"), "component-ids"),
        "digest",
        "left",
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the rows with the minimum ``doc_id`` in each component from ``find_jaccard_components``, with all columns.

    Rows with the same id and text are deduplicated. Texts without words are never treated as near-duplicates.
    """
    is_first = col("doc_id").eqNullSafe(col("component_id")).alias("is_first")
    key_counts = (
        find_jaccard_components(docs, width, percent)
        .groupBy(*_ROW_KEY, is_first)
        .count()
    )
    duplicates = key_counts.filter("count > 1 OR NOT is_first").drop("count")
    duplicates, metrics = store_with_metrics(
        duplicates, "duplicates", bool_or("is_first").alias("has_repeats")
    )

    rows = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    deduped = null_safe_join(
        rows,
        broadcast_if_small(duplicates, metrics["rows"] or 0),
        _ROW_KEY,
        "left_anti",
    )
    if metrics["has_repeats"]:
        repeated_keys = broadcast_if_small(
            duplicates.filter("is_first"), metrics["rows"]
        )
        deduped = deduped.unionByName(
            null_safe_join(rows, repeated_keys, _ROW_KEY, "left_semi").dropDuplicates(
                _ROW_KEY
            )
        )
    return deduped.select("row.*")


def _compute_set_profiles(texts: pa.Array, width: int, percent: int) -> list[pa.Array]:
    """Return each set's size, digest, extended hash-ordered prefix and maximum allowed unshared prefix tokens.

    A prefix extended by ``n - 1`` contains the first ``n`` tokens shared with any matching set. That set is at least
    as large as the overlap, which gives a lower bound on how many of those tokens its own prefix contains.
    """

    def min_prefix_overlap(size: np.ndarray) -> np.ndarray:
        return -(-min_overlap(size, percent) // _PREFIX_EXTENSION)

    sets = compute_shingle_sets(texts, width)
    sizes = np.array([len(tokens) for tokens in sets])
    min_overlaps = min_overlap(sizes, percent)
    lengths = sizes - min_overlaps + min_prefix_overlap(sizes)
    prefixes = _to_arrow_lists(
        [tokens[:length] for tokens, length in zip(sets, lengths)]
    )
    return [
        pa.array(sizes),
        pa.array(map(xxh3_128_digest, sets)),
        prefixes,
        pa.array(lengths - min_prefix_overlap(min_overlaps)),
    ]


def _to_arrow_lists(sets: list[np.ndarray]) -> pa.Array:
    return arrays.to_lists(
        np.concatenate(sets),
        arrays.lengths_to_offsets([len(tokens) for tokens in sets]),
    )


def _filter_candidate_sets(profiles: DataFrame, digest_groups: DataFrame) -> DataFrame:
    """Return the row key and ``node`` of each distinct set that passes the hash-ordered prefix filter."""
    representatives = digest_groups.filter("copies > 1").selectExpr(
        "digest", "node AS first"
    )
    duplicate_nodes = (
        profiles.join(representatives, "digest").filter("node != first").select("node")
    )
    duplicate_nodes = broadcast_if_small(*store_with_count(duplicate_nodes, "copies"))
    distinct_sets = profiles.filter("size > 0").join(
        duplicate_nodes, "node", "left_anti"
    )
    unshared_counts = (
        distinct_sets.select("node", explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    candidates = distinct_sets.join(unshared_counts, "node", "left").filter(
        "coalesce(unshared, 0) <= most_unshared"
    )
    return broadcast_if_small(
        *store_with_count(candidates.select(*_ROW_KEY, "node"), "screened")
    )


def _materialize_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> list[pa.Array]:
        return [_to_arrow_lists(compute_shingle_sets(batch, width))]

    candidate_texts = (
        null_safe_join(texts, candidates, _ROW_KEY).select("node", "text").distinct()
    )
    sets = with_computed_columns(
        candidate_texts, col("text"), compute_shingles, "tokens array<long>"
    )
    return store(
        sets.selectExpr("node", "bigint(size(tokens)) AS size", "tokens"),
        "shingle-sets",
    )


def _assign_tiles(sets: DataFrame, percent: int, tile_tokens: int) -> DataFrame:
    """Assign sets to tiles, returning ``node``, ``size``, shared ``tokens`` (rarest first), ``weight`` and ``tile``.

    Sets are grouped by minimum shared hash, which near-duplicates usually have in common. Large groups span several tiles.
    """
    tokens = sets.select("node", "size", explode("tokens").alias("token"))
    # Materialize so that Spark can split partitions skewed by frequent tokens in the join.
    shared_tokens = store(
        tokens.groupBy("token").count().filter("count > 1"), "shared-shingles"
    )
    ordered_sets = (
        tokens.join(shared_tokens, "token")
        .groupBy("node", "size")
        .agg(collect_list(struct("count", "token")).alias("tokens"))
        .filter(F.size("tokens") >= _min_overlap(percent))
        .withColumn("tokens", sort_array("tokens")["token"])
        .withColumns(
            {"anchor": array_min("tokens"), "weight": F.size("tokens") + _SET_OVERHEAD}
        )
    )
    num_tiles = ceil(F.sum("weight") / tile_tokens).alias("tiles")
    with_tile_counts = with_group_totals(
        store(ordered_sets, "ordered-sets"), "anchor", "node", num_tiles
    )
    tile = xxhash64("anchor", pmod(xxhash64("node"), "tiles")).alias("tile")
    return store(
        with_tile_counts.select("node", "size", "tokens", "weight", tile), "tiles"
    )


def _min_overlap(percent: int) -> Column:
    return expr(f"(size * {percent} + 99) DIV 100")


def _find_set_components(
    sets: DataFrame, percent: int, random_orders: int, tile_tokens: int
) -> DataFrame:
    """Return ``node`` and ``component`` for each set with at least one edge."""
    find_edges = partial(
        _compare,
        sets,
        percent=percent,
        random_orders=random_orders,
        tile_tokens=tile_tokens,
    )
    prefix = F.slice(
        "tokens", 1, (F.size("tokens") - _min_overlap(percent) + 1).cast("int")
    )
    postings = sets.select(
        "node", "size", "tile", F.size("tokens").alias("shared"), posexplode(prefix)
    ).selectExpr(
        "node",
        "size",
        "tile",
        "col AS token",
        f"(shared - pos) * {100 + percent}L DIV {percent} - size AS largest_partner",
    )
    # Pick a pseudo-random leader per token, which is likely to belong to the largest cluster containing that token.
    leader_aggs = min_by("node", xxhash64("node")).alias("leader"), min_by(
        "tile", xxhash64("node")
    ).alias("host")
    token_leaders = postings.groupBy("token").agg(
        *leader_aggs, (F.min("tile") != F.max("tile")).alias("is_spread")
    )
    postings = store(
        postings.join(
            store(token_leaders.filter("is_spread"), "token-leaders"), "token"
        ),
        "postings",
    )

    initial_probes = sets.selectExpr("node", "tile AS host").union(
        postings.select("node", "host")
    )
    initial_probes = store(initial_probes.distinct(), "visits")
    components = connected_components(find_edges(initial_probes))

    labelled_postings = postings.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    labelled_postings = store(labelled_postings, "placed-postings")
    leader_components = labelled_postings.filter("node = leader").selectExpr(
        "token", "component AS leading"
    )
    tile_stats = labelled_postings.groupBy("token", col("tile").alias("host")).agg(
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_visitor"),
        when(F.min("component") == F.max("component"), F.min("component")).alias(
            "sole_component"
        ),
    )
    # If two disconnected nodes share a token, at least one is outside the leader's component and probes the other's tile.
    remaining_probes, num_remaining = store_with_count(
        labelled_postings.drop("host")
        .join(leader_components, "token")
        .filter("component != leading")
        .join(tile_stats, "token")
        .filter(
            "smallest <= largest_partner AND size <= largest_visitor AND NOT sole_component <=> component"
        )
        .select("node", "host")
        .subtract(initial_probes),
        "visits",
    )
    return (
        _merge_components(components, store(find_edges(remaining_probes), "links"))
        if num_remaining
        else components
    )


def _compare(
    sets: DataFrame,
    visits: DataFrame,
    percent: int,
    random_orders: int,
    tile_tokens: int,
) -> DataFrame:
    """Return the edges found when each ``node`` probes a ``host`` tile. Hot tiles are salted by ``lane`` to limit skew."""
    weighted_probes = visits.join(sets.select("node", "weight"), "node")
    with_salt_counts = with_group_totals(
        weighted_probes,
        "host",
        "node",
        ceil(F.sum("weight") / (2 * tile_tokens)).alias("lanes"),
    )
    salted = store(
        with_salt_counts.select(
            "node", "host", pmod(F.hash("node"), "lanes").alias("lane")
        ),
        "lanes",
    )
    probe_sets = salted.join(sets, "node").withColumn("is_resident", lit(False))
    tile_sets = (
        salted.drop("node")
        .distinct()
        .join(sets, expr("host = tile"))
        .withColumn("is_resident", lit(True))
    )

    def find_group_edges(group: pa.Table) -> pa.Table:
        return find_spanning_edges(group, percent, random_orders)

    return (
        probe_sets.unionByName(tile_sets)
        .groupBy("host", "lane")
        .applyInArrow(find_group_edges, "source long, target long")
    )


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the components with new edges. Only edges between different components require another pass."""
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        joined = salted_lookup(
            edges,
            components.withColumnRenamed("node", endpoint),
            endpoint,
            other_endpoint,
        )
        edges = joined.withColumn(endpoint, coalesce("component", endpoint)).drop(
            "component"
        )
    merges = connected_components(edges)
    relabelled = salted_lookup(
        components, merges.toDF("component", "merged"), "component", "node"
    )
    new_nodes = merges.join(components, "node", "left_anti")
    return relabelled.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).unionByName(new_nodes)
