"""An exact set similarity join using Voronoi partitioning under the Jaccard distance.

A region has residents (the build side) and probes, and must emit every link between a resident and
a probe. Initially each set has both roles. Each level compares all sets in a region with a subset
of its residents, the pivots:

- If there are few residents, all of them are pivots and the region is a leaf.
- Otherwise each resident is assigned to the Voronoi cell of its nearest pivot. By the triangle
  inequality, a probe can match in a cell only if that cell's pivot is at most twice the distance
  threshold farther away than its nearest pivot. It is replicated to every cell in that window.

The cells become the regions of the next level. Each is split into a core (the residents linked to
its pivot) and the remainder. When only connected components are needed, a probe already connected
to the pivot skips the core, so a cluster of near duplicates resolves in one level, in linear time.

Roughly equidistant sets fall into every window, so splitting only replicates them. Such a region,
and any region remaining at the last level, uses all its residents as pivots, across as many tiles
as needed. No matches are dropped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marketpanel.llm.batches import as_numpy
from marketpanel.llm.frames import assign_bipartite_tiles, chunk_count
from marketpanel.llm.groups import find_local_roots
from marketpanel.llm.staging import stage
from marketpanel.operators.joins import look_up
from marketpanel.operators.rows import stack

_EPSILON = 1e-9

# A row is either a link from `node` to `other`, or the node's cell assignment for the next level.
_RESULT_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "other": pa.int64(),
        "region": pa.int64(),
        "pivot": pa.int64(),
        "core": pa.bool_(),
        "resident": pa.bool_(),
        "probe": pa.bool_(),
        "size": pa.int64(),
        "parent_members": pa.int64(),
    }
)


@dataclass(frozen=True)
class SplitConfig:
    """Settings for splitting regions. They affect how work is partitioned, never the result."""

    pivots: int = 8
    leaf_residents: int = 32
    max_levels: int = 4
    tile_pivots: int = 128
    tile_shingles: int = 100_000


def join_regions(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    config: SplitConfig,
    all_pairs: bool,
) -> DataFrame:
    """Link the sets in each region whose Jaccard similarity is at least `threshold`.

    `members` has `region`, `node` and `size`; `shingle_sets` has each `node`'s sorted `shingles`.
    The result has `node` and `other`. If `all_pairs` is set, it contains every link at least once.
    Otherwise it contains just enough links to produce the same connected components.
    """
    members = members.withColumns(
        {
            "resident": lit(True),
            "probe": lit(True),
            "parent_members": lit(None).cast("long"),
        }
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _compare_with_pivots(threshold, all_pairs, tile)

    links = []
    for levels_left in reversed(range(config.max_levels)):
        tiles = _build_tiles(members, config, levels_left).join(shingle_sets, "node")
        by_tile = tiles.groupBy("region", "block", "chunk")
        results = stage(
            by_tile.applyInArrow(compare_tile, from_arrow_schema(_RESULT_SCHEMA))
        )
        links.append(results.where(col("other").isNotNull()).select("node", "other"))
        cell_id = xxhash64("region", "pivot", "core").alias("region")
        members = results.where(col("other").isNull())
        members = members.select(
            cell_id, "node", "size", "resident", "probe", "parent_members"
        )
        if _get_active_regions(members).isEmpty():
            break
    return stack(links)


def _get_active_regions(members: DataFrame) -> DataFrame:
    """Return sizes of regions with both residents and probes, flagging any that failed to halve."""
    stats = members.groupBy("region").agg(
        count("*").alias("n_members"),
        coalesce(2 * count("*") > F.max("parent_members"), lit(False)).alias("stalled"),
        count_if("resident").alias("n_residents"),
        count_if("probe").alias("n_probes"),
        F.sum("size").alias("n_shingles"),
        F.max("size").alias("largest"),
        F.min("node").alias("least_node"),
    )
    return stats.where((col("n_residents") > 0) & (col("n_probes") > 0))


def _build_tiles(
    members: DataFrame, config: SplitConfig, levels_left: int
) -> DataFrame:
    """Tile each region, with its pivots on the left side and the sets to compare on the right."""
    members = look_up(members, _get_active_regions(members), ["region"])

    # Links are undirected, so the pivots can always come from the smaller side.
    swap = col("n_probes") < col("n_residents")
    is_resident = when(swap, col("probe")).otherwise(col("resident"))
    is_probe = when(swap, col("resident")).otherwise(col("probe"))
    n_residents = least("n_residents", "n_probes")

    tiling_is_cheaper = n_residents <= config.pivots * config.tile_pivots
    is_small = (n_residents <= config.leaf_residents) | (
        col("stalled") & tiling_is_cheaper
    )
    is_leaf = is_small | lit(levels_left == 0)
    sampled = is_resident & (
        pmod(xxhash64("region", "node"), n_residents) < config.pivots
    )
    n_blocks = greatest(
        chunk_count(n_residents, config.tile_pivots),
        least(
            chunk_count(n_residents * col("largest"), config.tile_shingles), n_residents
        ),
    )
    sides = members.select(
        "region",
        "node",
        "size",
        "n_members",
        is_resident.alias("resident"),
        is_probe.alias("probe"),
        is_leaf.alias("leaf"),
        when(is_leaf, is_resident)
        .otherwise(sampled | expr("node = least_node"))
        .alias("left"),
        (is_probe | ~is_leaf).alias("right"),
        when(is_leaf, n_blocks).otherwise(1).cast("int").alias("n_blocks"),
        chunk_count(col("n_shingles"), config.tile_shingles).alias("n_chunks"),
    )
    return assign_bipartite_tiles(sides)


def _compare_with_pivots(
    threshold: Fraction, all_pairs: bool, tile: pa.Table
) -> pa.Table:
    nodes, sizes, sets, left, right = as_numpy(
        tile, "node", "size", "shingles", "left", "right"
    )
    pivots = np.flatnonzero(left)
    members = np.flatnonzero(right)
    if not len(pivots) or not len(members):
        return _RESULT_SCHEMA.empty_table()
    pivots = pivots[np.argsort(nodes[pivots])]

    intersection_sizes = _intersection_sizes(sets[members], sets[pivots])
    union_sizes = sizes[members, None] + sizes[pivots] - intersection_sizes
    linked = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    src, dst = np.nonzero(linked)
    src, dst = members[src], pivots[dst]
    roots = nodes if all_pairs else find_local_roots(nodes, src, dst)
    src, dst = (nodes[src], nodes[dst]) if all_pairs else (nodes, roots)
    results = [pa.table({"node": src, "other": dst}).filter(src != dst)]

    if not tile["leaf"][0].as_py():
        non_pivot_mask = ~left[members]
        non_pivots = members[non_pivot_mask]
        results.append(
            _assign_to_cells(
                tile.drop_columns("shingles").take(non_pivots),
                nodes[pivots],
                distance=1 - (intersection_sizes / union_sizes)[non_pivot_mask],
                reach=float(1 - threshold),
                linked=linked[non_pivot_mask],
                connected=roots[non_pivots, None] == roots[pivots],
            )
        )
    return pa.concat_tables(
        [_RESULT_SCHEMA.empty_table(), *results], promote_options="default"
    )


def _intersection_sizes(sets: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vocabulary, rows = np.unique(np.concatenate(pivots), return_inverse=True)
    incidence = np.zeros((len(vocabulary), len(pivots)), bool)
    incidence[
        rows, np.repeat(np.arange(len(pivots)), [len(pivot) for pivot in pivots])
    ] = True
    sizes = np.empty((len(sets), len(pivots)), np.int64)
    for i, shingles in enumerate(sets):
        indices = vocabulary[:-1].searchsorted(shingles)
        sizes[i] = incidence[indices[vocabulary[indices] == shingles]].sum(axis=0)
    return sizes


def _assign_to_cells(
    members: pa.Table,
    pivots: np.ndarray,
    *,
    distance: np.ndarray,
    reach: float,
    linked: np.ndarray,
    connected: np.ndarray,
) -> pa.Table:
    """Assign members to cells for the next level. The matrices have shape (members, pivots)."""
    nodes, is_resident, is_probe = as_numpy(members, "node", "resident", "probe")
    min_distance = distance.min(axis=1, keepdims=True)

    # Sets that are disjoint from every pivot tie, so use the node id to spread them across cells.
    tiebreaker = (nodes[:, None] + np.arange(len(pivots))) % len(pivots)
    nearest_pivot = np.where(distance == min_distance, tiebreaker, -1).argmax(axis=1)
    in_cell = is_resident[:, None] & (nearest_pivot[:, None] == np.arange(len(pivots)))
    in_window = is_probe[:, None] & (distance <= min_distance + 2 * reach + _EPSILON)
    near_core = in_window & (distance <= 2 * reach + _EPSILON) & ~connected

    resident_mask = np.stack([in_cell & ~linked, in_cell & linked])
    probe_mask = np.stack([in_window, near_core])
    is_core, member_idx, pivot_idx = indices = np.nonzero(resident_mask | probe_mask)
    columns = {
        name: members[name].take(member_idx) for name in ("node", "region", "size")
    }
    columns["parent_members"] = members["n_members"].take(member_idx)
    roles = {"resident": resident_mask[indices], "probe": probe_mask[indices]}
    return pa.table(
        columns | roles | {"pivot": pivots[pivot_idx], "core": is_core.astype(bool)}
    )
