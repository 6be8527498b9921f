"""Graph algorithms implemented as iterative joins. Edges have the columns ``source`` and ``target``.

Both algorithms converge in a logarithmic number of iterations. Each iteration is materialized to shared storage,
which truncates the lineage and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from lendmart.operators.salting import salt, salted_lookup, with_group_totals
from lendmart.storage.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative node. Isolated nodes are omitted.

    Each iteration contracts every node into its first neighbour in a new pseudo-random order, which shrinks
    any graph by a constant factor, including long chains and hubs (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2018). Iteration stops when no edges remain.
    """
    contractions = []
    edges, edge_count = _simplify_graph(edges)
    while edge_count:
        leaders = _pick_leaders(edges, seed=len(contractions))
        contractions.append(leaders.select("node", "leader"))
        edges, edge_count = _simplify_graph(_relabel_edges(edges, leaders))
    if not contractions:
        return edges.toDF("node", "component")

    components = contractions.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(contractions):
        joined = salted_lookup(
            leaders, components.withColumnRenamed("node", "leader"), "leader", "node"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(component, leader) AS component"),
            "components",
        )
    return components


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each row's node."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return nodes.join(components, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def build_group_edges(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Build one edge from each member to its group's smallest member, which avoids generating all pairs."""
    members = (
        memberships.select(group_col, F.col(member_col).alias("source"))
        .dropna()
        .distinct()
    )
    return with_group_totals(
        members, group_col, "source", F.min("source").alias("target")
    ).drop(group_col)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and the minimum ``hops`` for every reachable pair of distinct nodes.

    Each iteration extends the longest known shortest paths by every known path, doubling the search depth.
    """
    paths = edges.filter("source != target").selectExpr("source", "target", "1 AS hops")
    depth = 1
    while not (frontier := paths.filter(F.col("hops") == depth)).isEmpty():
        extended = (
            frontier.selectExpr("source", "target AS via")
            .join(
                paths.selectExpr("source AS via", "target", f"hops + {depth} AS hops"),
                "via",
            )
            .filter("source != target")
            .drop("via")
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        paths = materialize(shortest, "paths")
        depth = depth * 2
    return paths


def _simplify_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct undirected edges, excluding self-loops, and their count."""
    ordered = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    distinct_edges = ordered.filter("source != target").distinct()
    materialized, metrics = materialize_with_metrics(
        distinct_edges, "edges", count("*").alias("n")
    )
    return materialized, metrics["n"] or 0


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each ``node`` with its ``leader`` (the neighbour with the lowest hash) and its neighbours' ``salts``.

    On even iterations the node itself is also a candidate; otherwise the endpoints of an edge would just swap labels.
    Odd iterations contract all spokes of a hub at once.
    """
    pairs = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    endpoints = F.col("neighbour"), F.col("node")
    neighbour_key, node_key = (
        struct(xxhash64(lit(seed), col), col.alias("name")) for col in endpoints
    )
    leader = F.min(neighbour_key if seed % 2 else least(neighbour_key, node_key))[
        "name"
    ].alias("leader")
    return materialize(
        pairs.groupBy("node").agg(
            leader, collect_set(salt("neighbour")).alias("salts")
        ),
        "leaders",
    )


def _relabel_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints with their leaders. Each join is salted on the other endpoint to avoid skew from hubs."""
    salted = leaders.select("node", explode("salts"), "leader")
    for end, other in (("source", "target"), ("target", "source")):
        edges = edges.withColumn("salt", salt(other)).join(
            salted.toDF(end, "salt", f"{end}_leader"), [end, "salt"]
        )
    return edges.selectExpr("source_leader AS source", "target_leader AS target")
