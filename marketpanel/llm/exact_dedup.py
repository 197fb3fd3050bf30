"""Exact deduplication by three-stage salted aggregation, so no task receives all copies of a text.

1. Each task aggregates the duplicates in its own partition, using Spark's partial aggregation.
2. The partial results are aggregated by digest and salt; the salt comes from the partition id.
3. The per-salt results, at most `salts` rows for any text, are aggregated by digest.

Every stage also groups by the full text, so a hash collision never merges different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, spark_partition_id, when

from marketpanel.llm.frames import enrich_rows, unique_column_name
from marketpanel.llm.staging import stage
from marketpanel.llm.text import collapse_whitespace, text_or_empty
from marketpanel.operators.joins import broadcast_if_small


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return sha2(text, 256)


def mark_exact_duplicates(
    docs: DataFrame, *, salts: int = 256, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Add `digest`, `keep_id`, `group_size` and `kept` to every document.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null and empty
    texts form one group. `keep_id` is the group's minimum id (null only if all ids are null), and
    `kept` is true for rows with that id. Duplicate rows are each counted and get the same result.
    """
    content = collapse_whitespace(text_or_empty())
    texts = docs.select("doc_id", content.alias("content"))
    groups = stage(_groups(texts.withColumn("digest", digest(col("content"))), salts))

    # Include the text in the final join key only when its digest has a hash collision.
    collision_text_col = unique_column_name(docs, "rival")
    colliding_digests = (
        groups.where(col("rival").isNotNull()).select("digest").distinct()
    )
    keyed_docs = enrich_rows(
        docs.withColumn("digest", digest(content)),
        broadcast_if_small(colliding_digests),
        {"digest": col("digest")},
        lambda collision: {collision_text_col: when(collision.isNotNull(), content)},
    )
    return enrich_rows(
        keyed_docs,
        groups,
        {"digest": col("digest"), "rival": col(collision_text_col)},
        lambda group: {
            "keep_id": group["keep_id"],
            "group_size": group["group_size"],
            "kept": col("doc_id").eqNullSafe(group["keep_id"]),
        },
    ).drop(collision_text_col)


def _groups(texts: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content, keeping the content as `rival` on a digest collision."""
    salted = texts.withColumn("salt", spark_partition_id() % salts)
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    by_digest = partial_groups.repartition("digest").groupBy("digest", "content")
    groups = by_digest.agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    return groups.withColumn("rival", when(has_collision, col("content"))).drop(
        "content"
    )
