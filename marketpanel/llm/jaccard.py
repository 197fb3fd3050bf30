"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join uses the recursive Voronoi partitioning in `voronoi.py`. It cannot start from the whole
corpus, because nearly every document is at distance 1 from any pivot and would fall into every
window. The initial regions are therefore built around pivots that are known to be close:

1. Similar sets share many of their smallest hashes. A prefix filter drops documents that share too
   few of theirs with the rest of the corpus, since they cannot have a match.
2. The rest are deduplicated into classes of identical sets. Similar sets share one of their rarest
   shingles, so the first set containing each such shingle becomes a pivot, and every set
   containing it is assigned to that pivot's region.

Both steps rely only on overlap counts and produce no false negatives.
"""

from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    row_number,
    xxhash64,
    zeroifnull,
)

from marketpanel.llm.frames import enrich_rows, unique_column_name
from marketpanel.llm.groups import with_groups
from marketpanel.llm.shingles import with_shingles
from marketpanel.llm.staging import stage, stage_with_ids
from marketpanel.llm.text import text_key, text_or_empty
from marketpanel.llm.voronoi import SplitConfig, join_regions
from marketpanel.operators.joins import broadcast_if_small, look_up
from marketpanel.operators.rows import top_per_key

# The prefix filter reads enough of the smallest hashes to cover 1 in this many shared shingles.
_ONE_IN = 5


class JaccardJoin:
    """A self-join linking documents whose `width`-word shingle sets meet a `similarity` threshold.

    Text is tokenised on ASCII whitespace, with A to Z lowercased. A text with fewer than `width`
    words is a single shingle. A null text, or one without words, has an empty set and is never
    linked, even to another empty set. The threshold is inclusive. Links depend only on the text,
    so duplicate rows are linked, and null or duplicate ids do not affect any link.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = 5,
        similarity: float = 0.75,
        splitting: SplitConfig = SplitConfig(),
    ):
        if width < 1 or not 0 < similarity <= 1:
            raise ValueError(
                "the width must be positive, and the similarity above 0 and at most 1"
            )
        self._docs = docs
        self._similarity = Fraction(similarity).limit_denominator(10_000)
        self._splitting = splitting

        # Tag collisions are safe: they only pool those rows' shingles in the prefix filter.
        text = text_or_empty()
        tag = coalesce(col("doc_id").cast("long"), xxhash64(text))
        texts = docs.select("doc_id", tag.alias("tag"), text.alias("text"))
        keyed = texts.withColumn("text_key", text_key(col("text")))
        self._sizes = stage(
            with_shingles(keyed, width, keep=lambda size: 0).drop("shingles")
        )

        prefix_length = partial(_prefix_length, self._similarity)
        prefixes = with_shingles(texts.drop("doc_id"), width, keep=prefix_length)
        candidate_tags = stage(self._tags_that_share_enough(prefixes))
        candidate_texts = texts.join(
            broadcast_if_small(candidate_tags), "tag", "left_semi"
        )
        classes = with_shingles(candidate_texts, width, keep=lambda size: size)
        classes = classes.where(col("size") > 0).groupBy("set_key", "size")
        self._classes = stage_with_ids(
            classes.agg(
                F.min("doc_id").alias("class_id"), first("shingles").alias("shingles")
            ),
            "node",
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `class_id` for each document.

        `component_id` is the minimum id in the document's connected component. `class_id` is the
        minimum id among documents with an identical set. Each is null only if all those ids are.
        """
        return self._sizes.join(self._groups, "set_key", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("group_first", "doc_id").alias("component_id"),
            coalesce("class_id", "doc_id").alias("class_id"),
        )

    def pairs(self) -> DataFrame:
        """Return each linked pair of distinct sets once, as `class_id` and the greater `other_id`.

        Unlike the other outputs, this grows quadratically with near-duplicate cluster size.
        """
        edges = self._links(every_pair=True)
        endpoints = [
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        ]
        class_ids = self._classes.select("node", "class_id")
        pairs = edges.select(endpoints).distinct().join(class_ids, "node")
        return pairs.join(class_ids.toDF("other", "id"), "other").select(
            least("class_id", "id").alias("class_id"),
            greatest("class_id", "id").alias("other_id"),
        )

    def one_per_group(self) -> DataFrame:
        """Drop near duplicates, keeping one row with the minimum id from each group."""
        text_groups = self._sizes.join(self._groups, "set_key").select(
            "text_key", "group"
        )
        group_col = unique_column_name(self._docs, "group")
        rank_col = unique_column_name(self._docs, "rank")
        docs = enrich_rows(
            self._docs,
            broadcast_if_small(stage(text_groups.distinct())),
            {"text_key": text_key(text_or_empty())},
            lambda text_group: {group_col: text_group["group"]},
        )
        grouped = docs.where(col(group_col).isNotNull())
        ungrouped = docs.where(col(group_col).isNull())
        deduplicated = top_per_key(
            grouped, [group_col], [asc_nulls_last("doc_id"), "text"], 1, rank_col
        )
        return ungrouped.union(deduplicated.drop(rank_col)).drop(group_col)

    @cached_property
    def _groups(self) -> DataFrame:
        classes = self._classes.select("node", "set_key", "class_id")
        return with_groups(classes, self._links(every_pair=False), "class_id")

    def _links(self, every_pair: bool) -> DataFrame:
        shingle_sets = self._classes.select("node", "shingles")
        return join_regions(
            self._regions, shingle_sets, self._similarity, self._splitting, every_pair
        )

    def _tags_that_share_enough(self, prefixes: DataFrame) -> DataFrame:
        postings = prefixes.select("tag", explode("shingles").alias("shingle"))
        by_shingle = postings.groupBy("shingle")
        frequencies = by_shingle.agg(F.min("tag").alias("tag"), count("*").alias("n"))
        singleton_counts = (
            frequencies.where(col("n") == 1)
            .groupBy("tag")
            .agg(count("*").alias("private"))
        )

        min_overlap = self._least_overlap()
        min_shared = ceil(min_overlap / _ONE_IN)
        thresholds = (
            self._sizes.where(col("size") > 0)
            .groupBy("tag")
            .agg(
                F.sum(col("size") - min_overlap + min_shared).alias("seen"),
                F.min(min_shared).alias("needed"),
            )
        )
        n_shared = col("seen") - zeroifnull("private")
        return (
            thresholds.join(singleton_counts, "tag", "left")
            .where(n_shared >= col("needed"))
            .select("tag")
        )

    @cached_property
    def _regions(self) -> DataFrame:
        postings = self._classes.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        shared_shingles = postings.groupBy("shingle").count().where(col("count") > 1)
        frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
        ranked = look_up(postings, shared_shingles, ["shingle"])
        ranked = ranked.withColumn("rank", row_number().over(frequency_window))
        rare_postings = stage(
            ranked.where(col("rank") >= self._least_overlap()).drop("count", "rank")
        )

        by_shingle = rare_postings.groupBy("shingle")
        pivots = by_shingle.agg(F.min("node").alias("region"), count("*").alias("n"))
        members = look_up(rare_postings, pivots.where(col("n") > 1), ["shingle"])
        return stage(members.select("region", "node", "size").distinct())

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set of `size` must share with any linked set."""
        numerator, denominator = self._similarity.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")


def _prefix_length(similarity: Fraction, size: int) -> int:
    """Return how many of a set's smallest hashes cover 1/`_ONE_IN` of a link's minimum overlap."""
    min_overlap = -(-size * similarity.numerator // similarity.denominator)
    return size - min_overlap + -(-min_overlap // _ONE_IN)
