"""Materialize intermediate results in the cluster's shared scratch directory.

A corpus is too large to keep every step's shuffle files on the executors' disks. Once a step's
result is written, its shuffle files are no longer needed, even for recovery, and are deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from marketpanel.sources.scratch import materialize, create_scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write rows to scratch space, delete the upstream shuffle files, and read the rows back."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, compression)


def stage_with_ids(
    rows: DataFrame, id_col: str, compression: str | None = None
) -> DataFrame:
    """Stage rows with a unique ID column. Persisting the IDs keeps them stable across retries."""
    return stage(rows.withColumn(id_col, monotonically_increasing_id()), compression)


def stage_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Stage rows bucketed by `key`, so that grouping by it later needs no shuffle."""
    spark = rows.sparkSession
    table = f"staged_{uuid.uuid4().hex}"
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = rows.write.bucketBy(min(get_shuffle_partitions(spark), max_buckets), key)
    with _shuffle_cleanup_enabled(spark):
        path = f"{create_scratch_folder(spark)}/rows"
        writer.saveAsTable(table, format="parquet", compression="zstd", path=path)
    staged = spark.table(table)
    # Dropping an external table keeps its files, and the DataFrame has already resolved the layout.
    spark.sql(f"DROP TABLE {table}")
    return staged


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")
