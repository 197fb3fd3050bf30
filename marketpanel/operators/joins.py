"""Joins that keep tasks balanced when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, first, isnotnull, isnull, struct

from marketpanel.operators.rows import repartition_for_sort, with_column_no_pushdown

MAX_BROADCAST_ROWS = 500_000


def look_up(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    The planner broadcasts the table if it is small. Otherwise, adaptive query execution splits a
    hot key across tasks, but only if both sides come directly from a shuffle, which a table just
    aggregated by the same keys does not. Recomputing a join key forces that shuffle.
    """
    return df.join(
        with_column_no_pushdown(table, keys[0], col(keys[0])), list(keys), how
    )


def sorted_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join materialized rows to a table with one row per key, returning them in key order.

    This takes one shuffle instead of two for a join and a sort. Each key stays in one partition.
    """
    entries = table.select(*keys, struct(*table.drop(*keys).columns).alias("_entry"))
    combined = repartition_for_sort(
        df.unionByName(entries, allowMissingColumns=True), *keys, in_order=True
    )
    entry = first("_entry", ignorenulls=True).over(Window.partitionBy(*keys))
    joined = combined.withColumn("_found", entry).where(
        isnull("_entry") & isnotnull("_found")
    )
    return joined.dropna(subset=list(keys)).select(*df.columns, "_found.*")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small enough."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def shuffle_if_large(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and hint a shuffle join if it is too big to broadcast.

    The planner estimates from file size, and repetitive rows can compress to under a byte each.
    A shuffle hash join is used while partitions are small, which avoids sorting the other side.
    """
    n_rows = df.count()
    if n_rows <= MAX_BROADCAST_ROWS:
        return df
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash" if n_rows <= MAX_BROADCAST_ROWS * n_partitions else "merge"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left equi-join on identically named key columns."""
    renames = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renames.items()
    ]
    return left.join(right.withColumnsRenamed(renames), conditions, how).drop(
        *renames.values()
    )
