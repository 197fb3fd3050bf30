"""A seeded, uniform two-pass shuffle of a corpus into shards.

The first pass partitions rows by a seeded hash into buckets that fit in a task's memory. The second
shuffles each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random
permutation of all rows, which is split into equally sized shards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructType

from marketpanel.llm.staging import stage
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.operators.ordered import OrderedGroups
from marketpanel.operators.rows import repeat_rows

BUCKET_BYTES = 16 << 20
_MIN_BUCKETS = 64
_ROW_OVERHEAD_BYTES = 64


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write shuffled shards to new Parquet partitions at `path/shard=N` and read them back.

    Rows within each file are sorted by `slot`.
    """
    sharded = shuffle_into_shards(docs, n_shards, seed=seed, bucket_bytes=bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, n_shards: int, *, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a `shard` and a contiguous index (`slot`) within it, both zero-based.

    Shard row counts differ by at most one. The order depends on the row values, `seed` and
    `bucket_bytes`, not on input order or partitioning. Nulls are treated as regular values, and
    duplicate rows are shuffled independently, however many there are.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = _with_content_hash(docs.drop("shard", "slot"), seed)
    hash_stats = stage(
        rows.groupBy("hash").agg(count("*").alias("n"), F.sum("size").alias("size"))
    )
    n_rows, total_bytes = hash_stats.agg(
        zeroifnull(F.sum("n")), zeroifnull(F.sum("size"))
    ).first()
    n_buckets = max(_MIN_BUCKETS, -(-total_bytes // bucket_bytes))

    numbered = _with_copy_numbers(
        rows.drop("size"), hash_stats.where(col("n") > 1).select("hash")
    )
    shuffle_key = xxhash64("hash", "copy")
    bucket = pmod(shuffle_key, lit(n_buckets))
    bucketed = numbered.select(bucket.alias("bucket"), shuffle_key.alias("draw"), "row")
    counts = OrderedGroups.of(stage(bucketed.groupBy("bucket").count()), [], ["bucket"])
    offsets = stage(counts.with_total_before("offset", col("count")).rows)

    schema = StructType([bucketed.schema["row"]]).add("position", LongType())
    buckets = bucketed.groupBy("bucket").cogroup(offsets.groupBy("bucket"))
    shuffled = buckets.applyInArrow(partial(_shuffle_bucket, seed), schema)
    shard = expr(f"position * {n_shards} div {max(n_rows, 1)}")
    shard_start = expr(f"(shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    slot = (col("position") - shard_start).alias("slot")
    return shuffled.withColumn("shard", shard).select(
        "row.*", slot, col("shard").cast("int")
    )


def fisher_yates(length: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of `range(length)`."""
    indices = list(range(length))
    for i, j in enumerate(rng.integers(np.arange(length), length).tolist()):
        indices[i], indices[j] = indices[j], indices[i]
    return indices


def _with_content_hash(docs: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a struct and add its seeded content hash and estimated size in memory."""
    values = [col("row")[name].cast("string") for name in docs.columns]
    lengths: list[Column] = [coalesce(octet_length(value), lit(-1)) for value in values]
    size = sum(lengths, lit(_ROW_OVERHEAD_BYTES + len(values)).cast("long"))
    content_hash = xxhash64(lit(seed), *lengths, *values)
    packed = docs.select(struct("*").alias("row"))
    return packed.select("row", content_hash.alias("hash"), size.alias("size"))


def _with_copy_numbers(rows: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Add a zero-based `copy` index so that duplicate rows are spread across buckets.

    Avoids collecting all copies of a row in one partition.
    """
    first_copies = rows.withColumn("copy", lit(0).cast("long"))
    if duplicate_hashes.isEmpty():
        return first_copies
    duplicate_hashes = broadcast_if_small(duplicate_hashes)
    counts = (
        rows.join(duplicate_hashes, "hash", "left_semi").groupBy("hash", "row").count()
    )
    duplicates = repeat_rows(stage(counts), "count", "copy").drop("count")
    return first_copies.join(duplicate_hashes, "hash", "left_anti").unionByName(
        duplicates
    )


def _shuffle_bucket(seed: int, rows: pa.Table, place: pa.Table) -> pa.Table:
    """Shuffle one bucket and assign global positions, starting at the offset in `place`.

    Input order is not guaranteed, so rows are first sorted by `draw` to make retries deterministic.
    """
    (bucket,) = place.to_pylist()
    if bucket["count"] != rows.num_rows:
        raise RuntimeError("the input changed between the two passes")
    rng = np.random.default_rng([seed % 2**64, bucket["bucket"]])
    indices = np.argsort(rows["draw"].to_numpy())[fisher_yates(rows.num_rows, rng)]
    positions = bucket["offset"] + np.arange(rows.num_rows)
    return pa.table({"row": rows["row"].take(indices), "position": positions})
