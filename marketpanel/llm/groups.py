"""Group linked near duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.staging import stage
from marketpanel.operators.components import connected_components, with_component
from marketpanel.operators.joins import look_up


def with_groups(nodes: DataFrame, edges: DataFrame, rank_col: str) -> DataFrame:
    """Add each `node`'s component as `group`, and its minimum `rank_col` as `group_first`."""
    grouped = stage(with_component(nodes, connected_components(edges), "node", "group"))
    min_ranks = grouped.groupBy("group").agg(F.min(rank_col).alias("group_first"))
    return look_up(grouped, min_ranks, ["group"])


def find_local_roots(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable from each node in a tile, using only that tile's edges.

    `src` and `dst` hold the edge endpoints as indices into `nodes`. Emitting one edge per node, to
    its root, preserves the components without materialising every pair in a dense cluster.
    """
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    src, dst = inverse[src], inverse[dst]
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return unique_nodes[roots[inverse]]
