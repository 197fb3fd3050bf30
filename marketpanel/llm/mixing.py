"""Weighted mixing of data sources using hash-based sampling.

Each source meets its target with full passes over its documents, plus a sample of those whose
seeded hash (`draw`) is below a threshold. The threshold comes from a histogram of word counts by
source and hash prefix; only the bucket that crosses the budget is refined further. Documents are
never sorted, and the sample for a budget is a superset of the sample for any smaller budget.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketpanel.llm.frames import enrich_rows, unique_column_name
from marketpanel.llm.staging import stage
from marketpanel.llm.text import text_or_empty, word_count
from marketpanel.operators.joins import broadcast_if_small, join_null_safe
from marketpanel.operators.ordered import with_row_number
from marketpanel.operators.rows import literal_rows, stack

# Either weights by source name (unlisted sources get 0), or a sequence of weights assigned
# round-robin to the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_DRAW_BITS = 60


class DataMixture:
    """A sampling plan for a mixture sized at `budget` times the corpus word count.

    The budget is allocated to sources by weight. Each target is capped at `max_passes` times the
    source size, and the excess is redistributed to the other sources. Documents are sampled whole,
    so a source deviates from its target by at most half the size of the document at its threshold.

    Null is treated as a regular source. A source with no words has a target of 0. Rows with the
    same id and text share a hash and are sampled the same number of times.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        budget: float = 1.0,
        max_passes: int = 1,
        seed: int = 0,
        bucket_bits: int = 12,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if not weight_values or min(*weight_values, budget, max_passes) < 0:
            raise ValueError(
                "there must be weights, and no weight or limit may be negative"
            )
        if bucket_bits < 1 or _DRAW_BITS % bucket_bits:
            raise ValueError(f"bucket_bits must divide {_DRAW_BITS}")
        self._docs = docs
        doc_hash = xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty())
        self._draw = shiftrightunsigned(doc_hash, 64 - _DRAW_BITS)
        size = word_count(text_or_empty()).alias("size")
        source = col("source").cast("string")
        self._sized = stage(
            docs.select("doc_id", source, size, self._draw.alias("draw"))
        )

        sources = stage(
            self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = _with_targets(
            stage(_with_weights(sources, weights)), budget, max_passes
        )
        passes = zeroifnull(floor(try_divide("target", "source_size")))
        targets = targets.withColumn("passes", passes)
        thresholds = _compute_thresholds(self._sized, targets, bucket_bits)
        plan = stage(join_null_safe(targets, thresholds, ["source"], "left"))
        self._plan = broadcast_if_small(plan)

    def report(self) -> DataFrame:
        """Return sampling statistics for each document.

        Columns: `doc_id`, `size`, `source_size`, `target`, `taken`, `source`, `copies`.
        """
        joined = join_null_safe(self._sized, self._plan, ["source"], "inner")
        copies = _copy_count(col("draw"), col("passes"), col("threshold"))
        sampled_words = (col("size") * copies).alias("taken")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "source",
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with zero or more copies of each document as planned."""
        copies_col = unique_column_name(self._docs, "copies")
        with_copies = enrich_rows(
            self._docs,
            self._plan,
            {"source": col("source").cast("string")},
            lambda plan: {
                copies_col: _copy_count(self._draw, plan["passes"], plan["threshold"])
            },
        )
        repeats = array_repeat(lit(0), col(copies_col).cast("int"))
        return with_copies.withColumn(copies_col, explode(repeats)).drop(copies_col)


def _copy_count(sample_hash: Column, passes: Column, threshold: Column) -> Column:
    return passes + when(sample_hash < threshold, 1).otherwise(0)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        source_weights = literal_rows(
            sources.sparkSession, rows, "source string, weight double"
        )
        return join_null_safe(sources, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        )
    numbered = with_row_number(sources, "number", [], [asc_nulls_last("source")])
    cycle = lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", cycle[(col("number") - 1) % len(weights)]
    ).drop("number")


def _with_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate each source's `target` word count by water-filling.

    The words per unit of weight (`level`) are increased until no more sources reach their cap.
    """
    weight = col("weight")
    cap = col("source_size").cast("double") * max_passes
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining = F.sum("source_size") * budget - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(cap, level * weight))
        level = next_level


def _compute_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Compute the hash `threshold` for each source whose full passes fall short of its target."""
    shortfall = (col("target") - col("passes") * col("source_size")).alias("needed")
    pending = targets.select("source", lit(0).cast("long").alias("prefix"), shortfall)
    pending = pending.where(col("needed") > 0)
    has_single_hash = col("lowest") == col("highest")
    include_boundary = 2 * col("needed") >= col("words")
    threshold = (col("lowest") + include_boundary.cast("long")).alias("threshold")

    resolved = []
    for suffix_bits in range(_DRAW_BITS, 0, -bucket_bits):
        boundaries = stage(
            _find_boundary_buckets(doc_sizes, pending, suffix_bits, bucket_bits)
        )
        resolved.append(boundaries.where(has_single_hash).select("source", threshold))
        pending = boundaries.where(~has_single_hash).select(
            "source", "prefix", "needed"
        )
        if pending.isEmpty():
            break
    return stack(resolved)


def _find_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, suffix_bits: int, bucket_bits: int
) -> DataFrame:
    """Split each source's pending bucket and return the sub-bucket that crosses its target."""
    prefixed = doc_sizes.where(col("size") > 0).withColumn(
        "prefix", shiftright("draw", suffix_bits)
    )
    matched = join_null_safe(
        prefixed, broadcast_if_small(pending), ["source", "prefix"], "inner"
    )
    refined = matched.withColumn(
        "prefix", shiftright("draw", suffix_bits - bucket_bits)
    )
    histogram = refined.groupBy("source", "needed", "prefix").agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    words, needed = col("words"), col("needed")
    prior_words = (
        F.sum(words).over(Window.partitionBy("source").orderBy("prefix")) - words
    )
    return histogram.withColumn("needed", needed - prior_words).where(
        (needed >= 0) & (needed < words)
    )
