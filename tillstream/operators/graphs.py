"""Connected components and PageRank on DataFrames of edges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from tillstream.operators.joins import lookup
from tillstream.operators.records import create_single_row_df
from tillstream.session import materialize

_EDGE_COLUMNS = ("source", "target")
_CHECKPOINT_INTERVAL = 5


def connected_components(
    edges: DataFrame,
    final_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Label each ``node`` of the undirected (``source``, ``target``) edges with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration maps every node to
    the node with the lowest hash among itself and its neighbours, then contracts the graph. The
    graph shrinks by a constant factor each time, so even a long chain needs only O(log n)
    iterations, and no adjacency list is ever collected.

    If ``final_solver`` is given, it labels the contracted graph once at most ``max_solver_edges``
    edges remain, avoiding the last iterations, which process very little data.
    """
    mappings = []
    edges = materialize(edges.select(*_EDGE_COLUMNS).distinct())
    while not mappings or edges.count() > (max_solver_edges if final_solver else 0):
        mappings.append(_find_min_neighbours(edges, seed=len(mappings)))
        edges = materialize(_contract_edges(edges, mappings[-1]))
    labels = final_solver(edges) if final_solver else mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            col("node").alias("component"), col("component").alias("final")
        )
        joined = lookup(mapping, final_labels, "component")
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("name"))
        for endpoint in _EDGE_COLUMNS
    )
    endpoints = edges.select(
        least(*hashed_endpoints).alias("lower"),
        explode(array(*_EDGE_COLUMNS)).alias("node"),
    )
    return endpoints.groupBy("node").agg(F.min("lower")["name"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in _EDGE_COLUMNS:
        joined = lookup(edges, mapping.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.withColumn(endpoint, col("component")).drop("component")
    non_loop_edges = edges.where(col("source") != col("target"))
    return non_loop_edges.select(
        least(*_EDGE_COLUMNS).alias("source"), greatest(*_EDGE_COLUMNS).alias("target")
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` after exactly ``iterations`` iterations.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. Scores start uniform and sum to 1.
    Dangling nodes (those with no outgoing edges) distribute their score evenly across all nodes.

    The base score common to all nodes is stored on an extra sentinel node. Each iteration is then
    a single join and sum, with no global aggregation to wait for in between.
    """
    node_count = nodes.count()
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    sentinel = struct(lit(None).cast(nodes.schema["node"].dataType).alias("node"))
    transitions = materialize(
        _build_transition_matrix(nodes, edges, sentinel, node_count, damping)
    )
    scores = materialize(
        create_single_row_df(nodes.sparkSession).select(
            sentinel.alias("source"), lit(1 / node_count).alias("held")
        )
    )
    for iteration in range(1, iterations + 1):
        contributions = lookup(transitions, scores, "source", "inner")
        incoming = contributions.groupBy("target").agg(
            F.sum(col("held") * col("share")).alias("held")
        )
        teleport = when(
            col("target.node").isNull(), (1 - damping) / node_count
        ).otherwise(0.0)
        scores = incoming.select(
            col("target").alias("source"), (col("held") + teleport).alias("held")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            scores = materialize(scores)
    base_score = scores.where(col("source.node").isNull()).select("held").scalar()
    scored = nodes.join(scores.select("source.node", "held"), "node", "left")
    return scored.select(
        *nodes.columns, (coalesce("held", lit(0.0)) + base_score).alias("score")
    )


def _build_transition_matrix(
    nodes: DataFrame,
    edges: DataFrame,
    sentinel: Column,
    node_count: int,
    damping: float,
) -> DataFrame:
    """Return the fraction of its score that each node, including the sentinel, sends to each target per iteration."""

    def to_node_struct(col_name: str) -> Column:
        return struct(col(col_name).alias("node"))

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    edge_transitions = lookup(edges, out_weights, "source").select(
        to_node_struct("source").alias("source"),
        to_node_struct("target").alias("target"),
        (damping * col("weight") / col("leaving")).alias("share"),
    )
    dangling_nodes = nodes.join(
        out_weights.select(col("source").alias("node")), "node", "left_anti"
    )
    node_transitions = edge_transitions.union(
        dangling_nodes.select(
            to_node_struct("node"), sentinel, lit(damping / node_count)
        )
    )
    # Every node's score includes the base score, so the sentinel's transitions are the sum over all nodes.
    sentinel_loop = create_single_row_df(nodes.sparkSession).select(
        sentinel.alias("target"), lit(0.0).alias("share")
    )
    sentinel_transitions = (
        node_transitions.select("target", "share")
        .union(sentinel_loop)
        .groupBy("target")
        .agg(F.sum("share").alias("share"))
    )
    return node_transitions.unionByName(
        sentinel_transitions.withColumn("source", sentinel)
    )
