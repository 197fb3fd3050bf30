"""Helpers for deduplicating, ranking, unioning, replicating and repartitioning rows."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import StructType

COPIES_PER_CHUNK = 100_000
ROWS_PER_PARTITION = 2_000_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order`, keeping all columns.

    Uses an aggregation so that each task reduces a key to one row before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*rows.columns)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, with a 1-based row number in `rank_col`.

    The limit is a literal, which lets Spark apply it per key in each task before the shuffle.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= limit)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def literal_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from literal rows, via Arrow so the planner knows its size."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row `count_col` times, with a 0-based copy index in `index_col`.

    Copies are generated in chunks that are shuffled first, so a large count cannot skew one task.
    """
    count = col(count_col).cast("bigint")
    chunk_starts = sequence(lit(0).cast("bigint"), count - 1, lit(COPIES_PER_CHUNK))
    chunks = (
        rows.where(count > 0)
        .withColumn("_start", explode(chunk_starts))
        .hint("rebalance")
    )
    chunk_end = least(col("_start") + COPIES_PER_CHUNK, count) - 1
    return chunks.withColumn(index_col, explode(sequence("_start", chunk_end))).drop(
        "_start"
    )


def with_column_no_pushdown(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column while preventing its expression from being inlined into downstream filters.

    The optimiser pushes filters below a plain projection, which would evaluate an expensive
    expression, such as text parsing, several times.
    """
    return rows.withColumn(name, explode(array(expr)))


def repartition_if_small(rows: DataFrame, *colocate_by: Column | str) -> DataFrame:
    """Repartition across all cores if at least half of them would otherwise be idle.

    Rows in the same partition with equal `colocate_by` values stay together, which is cheaper than
    round-robin partitioning. The source partition ID is part of the key, so a hot value spanning
    several partitions stays spread out.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    if 2 * rows.rdd.getNumPartitions() > n_cores:
        return rows
    keys = [*colocate_by, spark_partition_id()] if colocate_by else []
    return rows.repartition(n_cores, *keys)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores so Spark does not coalesce small, expensive groups."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_for_sort(
    rows: DataFrame, *keys: str, in_order: bool = False
) -> DataFrame:
    """Repartition narrow rows by `keys` into partitions small enough to sort in memory.

    Triggers a count, so the input should be read directly from files. `in_order` selects range
    partitioning, so each task writes to few directories of a table partitioned by the first key.
    """
    n_partitions = math.ceil(rows.count() / ROWS_PER_PARTITION)
    repartition = rows.repartitionByRange if in_order else rows.repartition
    if n_partitions <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return repartition(*keys)
    return repartition(n_partitions, *keys)
