"""Near-duplicate detection for embeddings, using a product-quantised inverted index (IVF-PQ).

Identical vectors are deduplicated first. Each distinct vector is encoded into the inverted list of
its nearest centroid and probes the lists with a nearby boundary. Within a list, distance table
lookups on the PQ codes prune most pairs, and exact cosine similarity is computed for the rest.
Lists of any size are split into tiles, which emit counts and one edge per vector, never all pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exists,
    first,
    forall,
    isnull,
    lit,
    size,
    xxhash64,
    zeroifnull,
)

from marketpanel.llm.batches import as_numpy
from marketpanel.llm.frames import (
    enrich_rows,
    bounded_sample,
    assign_bipartite_tiles,
    chunk_count,
)
from marketpanel.llm.groups import find_local_roots, with_groups
from marketpanel.llm.quantizer import Quantizer, l2_normalise
from marketpanel.llm.staging import stage, stage_with_ids
from marketpanel.operators.joins import look_up

_INVERTED_LIST_KEYS = ["list", "label", "width"]
_ROWS_PER_BATCH = 1024
_SAMPLE_ROWS_PER_LIST = 8
_EPSILON = 1e-9


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the index.

    The index is trained on at most `sample_rows` vectors but contains every vector. The number of
    lists is the square root of the largest label's size, if the sample is large enough to fit them.

    A vector probes the lists whose boundary is within `probe_reach` times the match radius. At 1
    no match can be missed. At 0.5 a match is missed only if the line between the two vectors is
    almost perpendicular to a boundary, which is very rare in dozens of dimensions.
    """

    sample_rows: int = 32_768
    probe_reach: float = 0.5
    tile_rows: int = 1024


def mark_embedding_duplicates(
    embeddings: DataFrame, *, cosine: float = 0.98, index: IndexConfig = IndexConfig()
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to rows of `vec_id`, `embedding` and `label`.

    Two rows are linked if they have the same label and dimension, and a double-precision cosine
    similarity of at least `cosine`. A row is never linked if its label is null, or if its vector is
    null, empty, zero, or has a null or non-finite element. `n_links` counts the other directly
    linked rows, including duplicates. `component_id` is the minimum id in the connected component
    (null only if all ids are null), and `kept` is true for rows with that id.
    """
    if not 0 < cosine < 1:
        raise ValueError("the cosine must lie between 0 and 1")
    points = _distinct_points(embeddings)
    edges = stage(_search_index(points, _fit_quantizer(points, index), cosine, index))

    groups = with_groups(
        points.drop("embedding"), edges.select("node", "root"), "first_id"
    )
    link_counts = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def build_dedup_columns(point: Column) -> dict[str, Column]:
        component_id = coalesce(point["group_first"], col("vec_id")).cast("long")
        return {
            "n_links": zeroifnull(point["n_links"]) + zeroifnull(point["copies"] - 1),
            "component_id": component_id,
            "kept": col("vec_id").eqNullSafe(component_id),
        }

    point_stats = groups.join(link_counts, "node", "left").select(
        "key", "copies", "n_links", "group_first"
    )
    return enrich_rows(
        embeddings, point_stats, {"key": _point_key()}, build_dedup_columns
    )


def _point_key() -> Column:
    """Return a 128-bit hash key of the label and vector."""
    hash_inputs = [isnull("label"), "label", array_size("embedding"), "embedding"]
    return array(*(xxhash64(lit(seed), *hash_inputs) for seed in range(2)))


def _distinct_points(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    points = (
        embeddings.where(is_valid)
        .groupBy(_point_key().alias("key"), "label")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )
    return stage_with_ids(points.withColumn("width", size("embedding")), "node")


def _fit_quantizer(points: DataFrame, index: IndexConfig) -> Quantizer:
    sample_table = (
        bounded_sample(points, "key", index.sample_rows).select("embedding").toArrow()
    )
    sample = list(*as_numpy(sample_table, "embedding")) or [np.ones(1)]
    max_label_size = (
        points.groupBy("label").count().agg(zeroifnull(F.max("count"))).first()[0]
    )
    n_lists = min(math.isqrt(max_label_size), len(sample) // _SAMPLE_ROWS_PER_LIST)
    return Quantizer.fit(sample, max(n_lists, 1))


def _search_index(
    points: DataFrame, quantizer: Quantizer, cosine: float, index: IndexConfig
) -> DataFrame:
    """Return one row per tile and linked `node`, with its tile-local `n_links` and `root`."""
    radius = math.sqrt(2 - 2 * cosine)
    entries = points.select("node", "embedding").mapInArrow(
        partial(_assign_to_lists, quantizer, index.probe_reach * radius),
        "node long, list long, resident boolean, code binary, error double",
    )
    entries = stage(entries.join(points.select("node", "label", "width"), "node"))
    list_sizes = entries.groupBy(*_INVERTED_LIST_KEYS).agg(
        count_if("resident").alias("n_residents"),
        chunk_count(count_if("resident"), index.tile_rows).alias("n_blocks"),
        chunk_count(count("*"), index.tile_rows).alias("n_chunks"),
    )
    sized_entries = look_up(
        entries, list_sizes.where(col("n_residents") > 0), _INVERTED_LIST_KEYS
    )
    tiles = assign_bipartite_tiles(
        sized_entries.withColumns({"left": col("resident"), "right": lit(True)})
    )
    tiles = tiles.join(points.select("node", "copies", "embedding"), "node")
    return tiles.groupBy(*_INVERTED_LIST_KEYS, "block", "chunk").applyInArrow(
        lambda tile: _link_tile(quantizer, cosine, radius, tile),
        "node long, root long, n_links long",
    )


def _assign_to_lists(
    quantizer: Quantizer, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit rows for each vector's own list and the later lists it probes; earlier lists probe it."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_BATCH):
            nodes, vectors = as_numpy(
                batch.slice(offset, _ROWS_PER_BATCH), "node", "embedding"
            )
            points = quantizer.points(vectors)
            assignments, codes, errors = quantizer.encode(points)
            centroid_ids = np.arange(len(quantizer.centroids))
            is_probed = quantizer.lists_within(points, assignments, reach) & (
                centroid_ids > assignments[:, None]
            )
            row_idx, list_ids = np.nonzero(
                is_probed | (centroid_ids == assignments[:, None])
            )
            is_query_only = list_ids != assignments[row_idx]
            encoded_idx = pa.array(row_idx, mask=is_query_only)
            yield pa.record_batch(
                {
                    "node": nodes[row_idx],
                    "list": list_ids,
                    "resident": ~is_query_only,
                    "code": pa.array([code.tobytes() for code in codes]).take(
                        encoded_idx
                    ),
                    "error": pa.array(errors).take(encoded_idx),
                }
            )


def _link_tile(
    quantizer: Quantizer, cosine: float, radius: float, tile: pa.Table
) -> pa.Table:
    nodes, copies, vectors = as_numpy(tile, "node", "copies", "embedding")
    encoded_idx, query_idx, is_linked = _find_candidates(quantizer, radius, tile)
    unit_vectors = l2_normalise(np.stack(vectors))
    is_linked &= unit_vectors[encoded_idx] @ unit_vectors[query_idx].T >= cosine

    n_links = np.zeros(len(nodes), np.int64)
    n_links[encoded_idx] += is_linked @ copies[query_idx]
    n_links[query_idx] += copies[encoded_idx] @ is_linked
    src, dst = np.nonzero(is_linked)
    roots = find_local_roots(nodes, encoded_idx[src], query_idx[dst])
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_candidates(
    quantizer: Quantizer, radius: float, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of the candidate encoded and query rows, and a mask of candidate pairs.

    The radius is widened by each code's known quantisation error, so by the triangle inequality
    there are no false negatives.
    """
    nodes, vectors, is_resident = as_numpy(tile, "node", "embedding", "resident")
    codes, errors, is_left, is_right = as_numpy(tile, "code", "error", "left", "right")
    encoded_idx = np.flatnonzero(is_left)
    query_idx = np.flatnonzero(is_right)
    if not len(encoded_idx) or not len(query_idx):
        return (
            encoded_idx,
            query_idx,
            np.zeros((len(encoded_idx), len(query_idx)), bool),
        )

    codes = np.frombuffer(b"".join(codes[encoded_idx]), np.uint8).reshape(
        len(encoded_idx), -1
    )
    points = quantizer.points(vectors[query_idx])
    squared_distances = quantizer.coded_distances(
        codes, points, tile["list"][0].as_py()
    )
    is_candidate = (
        squared_distances <= (radius + errors[encoded_idx, None]) ** 2 + _EPSILON
    )
    # Two vectors assigned to the same list are compared in both directions, so keep only one.
    is_candidate &= ~is_resident[query_idx] | (
        nodes[encoded_idx, None] < nodes[query_idx]
    )
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    return (
        encoded_idx[row_mask],
        query_idx[col_mask],
        is_candidate[np.ix_(row_mask, col_mask)],
    )
