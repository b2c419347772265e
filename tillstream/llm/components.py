"""Connected components of linked documents, each labelled with its minimum id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import lookup

# The graph is contracted across the cluster until the remaining edges fit easily in one task (16 MB).
REMAINDER_EDGES = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in the (``source``, ``target``) edges with its minimum reachable id as ``component_id``."""
    labelled_df = connected_components(
        edges, _label_remaining_components, REMAINDER_EDGES
    )
    min_ids_df = labelled_df.groupBy("component").agg(
        F.min("node").alias("component_id")
    )
    return lookup(labelled_df, min_ids_df, "component").select(
        col("node").alias("doc_id"), "component_id"
    )


def _label_remaining_components(edges: DataFrame) -> DataFrame:
    return edges.groupBy().applyInArrow(
        _compute_local_components, "node long, component long"
    )


def _compute_local_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["source"].to_numpy(), edges["target"].to_numpy()], return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"node": nodes, "component": nodes[roots]})
