"""Corpus-wide deduplication of exact and near-duplicate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketpanel.llm.frames import enrich_rows
from marketpanel.llm.groups import with_groups
from marketpanel.llm.simhash import similar_lines
from marketpanel.llm.staging import stage, stage_with_ids
from marketpanel.llm.text import WORD_CHARACTER, let, normalise_words, text_or_empty
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.sources.scratch import release


def dedup_lines(
    docs: DataFrame, *, similarity: float = 0.8, n_blocks: int = 6
) -> DataFrame:
    """Remove duplicate lines from `text`, keeping one line per duplicate group in the corpus.

    Lines are split on line feeds and compared ignoring case, punctuation and extra spaces. A group
    is a connected component of exact matches and near-duplicates found by `similar_lines`. The
    first occurrence in the document with the lowest id is kept verbatim. Increasing `n_blocks`
    improves near-duplicate recall at a higher cost.

    Lines without a letter or digit are always kept. Null text stays null, and a text with all its
    lines removed becomes empty. Rows with the same id and text count as one document and get the
    same result. Ties between different texts with the same id are broken by text hash.
    """
    doc_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64(text_or_empty())}
    # Use zstd: the lines are nearly as large as the corpus and stay on disk for all later steps.
    lines = stage_with_ids(
        _first_occurrences(docs.withColumns(doc_keys)), "node", "zstd"
    )
    edges = stage(similar_lines(lines, n_blocks, similarity))

    positions = lines.select("node", "place")
    linked_nodes = broadcast_if_small(
        edges.select(explode(array("node", "other")).alias("node"))
    )
    grouped = with_groups(
        positions.join(linked_nodes, "node", "left_semi"), edges, "place"
    )
    duplicates = stage(grouped.where(col("place") != col("group_first")).select("node"))
    retained = positions.join(
        broadcast_if_small(duplicates), "node", "left_anti"
    ).select("place.*")
    retained_by_doc = stage(
        retained.groupBy(*doc_keys).agg(collect_list("number").alias("numbers"))
    )
    release(lines, edges, duplicates)
    return enrich_rows(
        docs,
        retained_by_doc,
        doc_keys,
        lambda row: {"text": _filter_lines(row["numbers"])},
    )


def _first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct normalised `line` and the position (`place`) of its first occurrence.

    Lines without words collapse into one empty line, which is cheaper than filtering them out.
    """
    exploded = posexplode(split("text", "\n")).alias("number", "line")
    lines = docs.select("doc_id", "text_hash", exploded)
    position = struct(
        isnull("doc_id").alias("nameless"), "doc_id", "text_hash", "number"
    )
    lines = lines.select(
        normalise_words(col("line")).alias("line"), position.alias("place")
    )

    # The hash is only an optimisation: it lets the aggregation's sort avoid comparing whole lines.
    by_line = lines.groupBy(xxhash64("line").alias("hash"), "line")
    return by_line.agg(F.min("place").alias("place")).drop("hash")


def _filter_lines(line_numbers: Column) -> Column:
    """Filter `text` to the given line numbers, plus any lines without words."""

    def select_lines(lines: Column) -> Column:
        wordless = transform(
            lines, lambda line, n: when(~line.rlike(WORD_CHARACTER), n)
        )
        retained = array_union(coalesce(line_numbers, array()), array_compact(wordless))
        return array_join(transform(sort_array(retained), lambda n: lines[n]), "\n")

    return let(split("text", "\n"), select_lines)
