"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def enrich_rows(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add or replace columns of `df` by left-joining a lookup table with at most one row per key.

    `join_keys` maps each key column of `lookup_df` to an expression on `df`; the join is null-safe.
    `build_columns` receives the matching lookup row as a struct, or null if there is no match.
    Column names on the two sides cannot collide.
    """
    lookup_col = unique_column_name(df, "fact")
    key_col = unique_column_name(df, "key")
    keyed = df.withColumn(
        key_col, struct(*(expr.alias(name) for name, expr in join_keys.items()))
    )
    join_conditions = [
        col(key_col)[name].eqNullSafe(col(lookup_col)[name]) for name in join_keys
    ]
    joined = keyed.join(
        lookup_df.select(struct("*").alias(lookup_col)), join_conditions, "left"
    )
    return joined.withColumns(build_columns(col(lookup_col))).drop(lookup_col, key_col)


def bounded_sample(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Deterministically sample up to `limit` rows, selected and ordered by a unique key's hash."""
    key_hash = xxhash64(key_col)
    sampled = df.where(pmod(key_hash, lit(max(df.count(), 1))) < limit)
    return sampled.orderBy(key_hash).limit(limit)


def chunk_count(total: Column, chunk_size: int) -> Column:
    """Return the number of chunks of `chunk_size` needed to hold `total`, at least one."""
    return greatest(ceil(total / chunk_size), lit(1)).cast("int")


def assign_bipartite_tiles(nodes: DataFrame) -> DataFrame:
    """Partition the cross product of a group's two sides into tiles, for groups of any size.

    Each `node` is flagged `left`, `right` or both. The left side is split into `n_blocks` and the
    right into `n_chunks`. A node is replicated to each tile (`block`, `chunk`) that needs it, with
    the flags set to its role in that tile. Every left-right pair appears in exactly one tile.
    """
    node_block = pmod(xxhash64(lit("block"), "node"), col("n_blocks")).cast("int")
    node_chunk = pmod(xxhash64(lit("chunk"), "node"), col("n_chunks")).cast("int")

    def build_tiles(
        side_col: str, count_col: str, make_tile: Callable[[Column], Column]
    ) -> Column:
        indices = when(col(side_col), sequence(lit(0), col(count_col) - 1)).otherwise(
            array()
        )
        return transform(indices, make_tile)

    left_tiles = build_tiles("left", "n_chunks", lambda chunk: array(node_block, chunk))
    right_tiles = build_tiles(
        "right", "n_blocks", lambda block: array(block, node_chunk)
    )
    on_both_sides = col("left") & col("right")
    right_tiles = F.filter(
        right_tiles, lambda tile: ~(on_both_sides & (tile[0] == node_block))
    )
    tile = col("tile")
    tile_columns = {
        "block": tile[0],
        "chunk": tile[1],
        "left": col("left") & (tile[0] == node_block),
        "right": col("right") & (tile[1] == node_chunk),
    }
    replicated = nodes.withColumn(
        "tile", explode(concat(left_tiles, right_tiles))
    ).withColumns(tile_columns)
    return replicated.drop("tile", "n_blocks", "n_chunks")
