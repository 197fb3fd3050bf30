"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

The identifiers in a corpus are its protected entities. Masking them is not enough: a rare name that
often co-occurs with an address can still re-identify it. A term `t` discloses the fraction

    PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

of the information content of an entity `e`, which is 1 if the term never occurs without the entity.
The probabilities are relative document frequencies of the entity, the term, and their co-occurrence
at any distance. A term that reaches the disclosure threshold for any entity is generalised to a
prefix throughout the corpus, or redacted if the prefix also reaches the threshold.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    encode,
    exp,
    explode,
    greatest,
    isnull,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketpanel.llm.frames import enrich_rows
from marketpanel.llm.identifiers import (
    IDENTIFIER_KINDS,
    split_on_matches,
    find_identifiers,
    locate_matches,
)
from marketpanel.llm.staging import stage
from marketpanel.llm.text import WORD_CHARACTER, let, text_key, text_or_empty
from marketpanel.operators.joins import broadcast_if_small, look_up
from marketpanel.operators.rows import with_column_no_pushdown

TERM_KIND = "term"
REDACTION_MARKER = "[REMOVED]"
_TERM_PATTERN = f"{WORD_CHARACTER}+"
_KIND_NAMES = [*(kind.name for kind in IDENTIFIER_KINDS), TERM_KIND]
_UTF32_BOM = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class DisclosureRule:
    """Settings for detecting and generalising sensitive terms.

    A term is sensitive if its disclosure score for an entity is at least `threshold`. A single text
    is weak evidence, so if they co-occur in fewer than `min_texts` distinct texts, the estimate is
    smoothed with one pseudo-document containing the term but not the entity. A generalised term
    keeps its first `stem_length` characters.
    """

    threshold: float = 0.95
    min_texts: int = 2
    stem_length: int = 3


def sanitise(docs: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Mask identifiers and sensitive terms in `text`, and add their `spans` in the original text.

    Each span has a `kind` (email, ip, card, phone or term), a `start` and an exclusive `end` in
    code points. Spans are sorted by start, then by kind in that order. Spans of different
    identifiers may overlap; terms inside an identifier are omitted. Terms are case-insensitive runs
    of letters and digits. Null text stays null, and null or empty text has no spans. Identical
    texts get identical results, and every row counts towards the probabilities.
    """
    key = text_key(text_or_empty())
    texts = docs.select(key.alias("key"), text_or_empty().alias("text"))
    mentions = stage(find_identifiers(texts))
    sensitive_terms = broadcast_if_small(
        stage(find_sensitive_terms(texts, mentions, rule))
    )

    masks = lit([f"[{kind.name.upper()}]" for kind in IDENTIFIER_KINDS])
    pii_spans = mentions.select(
        "key", "kind", "start", "end", masks[col("kind")].alias("stand_in")
    )
    edits = stage(
        _collect_edits(pii_spans.unionByName(_find_term_spans(texts, sensitive_terms)))
    )
    return enrich_rows(
        docs, edits, {"key": key}, lambda row: _apply_edits(row["edits"])
    )


def find_sensitive_terms(
    texts: DataFrame, mentions: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return each `term` that reaches the disclosure threshold and its replacement (`stand_in`)."""
    text_entities = stage(_get_text_entities(mentions, texts.count(), rule))
    may_disclose = col("n_term") <= col("most_n_term")
    bounds = stage(
        text_entities.groupBy("key").agg(F.max("most_n_term").alias("most_n_term"))
    )
    matched_texts = texts.join(broadcast_if_small(bounds), "key").distinct()
    text_terms = matched_texts.select(
        "key", "most_n_term", _explode_terms_and_stems("text", rule)
    )
    by_term = texts.select(_explode_terms_and_stems("text", rule)).groupBy("term")
    text_terms = look_up(text_terms, by_term.agg(count("*").alias("n_term")), ["term"])
    rare_terms = stage(text_terms.where(may_disclose).drop("most_n_term"))

    pairs = rare_terms.join(text_entities, "key").where(may_disclose)
    pairs = pairs.groupBy("entity", "information", "term", "n_term")
    pairs = pairs.agg(F.sum("copies").alias("n_both"), count("*").alias("n_texts"))
    information = col("information")
    n_term = col("n_term") + _pseudo_count(rule)
    disclosure = try_divide(information + log(col("n_both") / n_term), information)
    sensitive = stage(
        pairs.where(disclosure >= rule.threshold).select("term").distinct()
    )

    is_stem = col("term").endswith("*")
    sensitive_stems = sensitive.where(is_stem).select(col("term").alias("risky_stem"))
    stem = _stem(col("term"), rule)
    joined = sensitive.where(~is_stem).join(
        sensitive_stems, stem == col("risky_stem"), "left"
    )
    replacement = coalesce(when(isnull("risky_stem"), stem), lit(REDACTION_MARKER))
    return joined.select("term", replacement.alias("stand_in"))


def _get_text_entities(
    mentions: DataFrame, n_docs: int, rule: DisclosureRule
) -> DataFrame:
    """Return each text's entities with their `information` content and the bound `most_n_term`.

    A co-occurrence count cannot exceed the entity's document frequency, so a term in more than
    `most_n_term` documents cannot reach the threshold. Entities that occur in exactly the same texts
    have equal scores and are merged, so a long list of addresses is joined to its terms only once.
    """
    text_entities = mentions.select("key", "copies", "entity").distinct()
    entities = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"),
        count("*").alias("n_texts"),
        bit_xor(xxhash64("key")).alias("merged"),
    )
    information = log(lit(n_docs) / col("n_entity"))
    max_doc_freq = col("n_entity") * exp((1 - rule.threshold) * information + 1e-9)
    stats = {
        "information": information,
        "most_n_term": max_doc_freq - _pseudo_count(rule),
    }
    entities = entities.withColumns(stats).where(col("most_n_term") >= 1)
    text_entities = look_up(text_entities, entities, ["entity"])
    return text_entities.select(
        "key", "copies", col("merged").alias("entity"), *stats
    ).distinct()


def _pseudo_count(rule: DisclosureRule) -> Column:
    """Return the smoothing count for a term: 1 if `n_texts` is below `rule.min_texts`, else 0."""
    return (col("n_texts") < rule.min_texts).cast("int")


def _extract_terms(column: str) -> Column:
    return regexp_extract_all(lower(column), lit(_TERM_PATTERN), 0)


def _stem(term: Column, rule: DisclosureRule) -> Column:
    """Generalise a term to its prefix followed by `*`, or return null if it is too short."""
    stem = concat(substring(term, 1, rule.stem_length), lit("*"))
    return when(length(term) > rule.stem_length, stem)


def _explode_terms_and_stems(column: str, rule: DisclosureRule) -> Column:
    """Explode a text's distinct terms and stems, so that both get the same disclosure check."""

    def with_stems(terms: Column) -> Column:
        stems = array_distinct(transform(terms, lambda term: _stem(term, rule)))
        return concat(terms, array_compact(stems))

    return explode(let(array_distinct(_extract_terms(column)), with_stems)).alias(
        "term"
    )


def _find_term_spans(texts: DataFrame, sensitive_terms: DataFrame) -> DataFrame:
    """Find the spans of sensitive terms, computing offsets only for texts that contain one."""
    terms = texts.select("key", explode(_extract_terms("text")).alias("term"))
    matched_keys = stage(
        terms.join(sensitive_terms, "term", "left_semi").select("key").distinct()
    )
    matched_texts = texts.join(broadcast_if_small(matched_keys), "key", "left_semi")
    splits = with_column_no_pushdown(
        matched_texts, "cuts", split_on_matches(col("text"), _TERM_PATTERN)
    )
    splits = splits.withColumn("kind", lit(len(IDENTIFIER_KINDS)))
    spans = locate_matches(
        splits, lambda split: struct(lower(split["match"]).alias("term"))
    )
    return spans.join(sensitive_terms, "term").drop("term", "copies")


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Collect each text's spans into sorted `edits`; `covered` is the max end of earlier spans."""
    window = Window.partitionBy("key").orderBy("start", "kind")
    max_prior_end = zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    spans = spans.withColumn("covered", max_prior_end)
    spans = spans.where(
        (col("kind") < len(IDENTIFIER_KINDS)) | (col("end") > col("covered"))
    )
    edit = struct("start", "kind", "end", "covered", "stand_in")
    return spans.groupBy("key").agg(sort_array(collect_list(edit)).alias("edits"))


def _apply_edits(edits: Column) -> dict[str, Column]:
    def to_span(edit: Column) -> Column:
        kind = lit(_KIND_NAMES)[edit["kind"]].alias("kind")
        return struct(kind, edit["start"].alias("start"), edit["end"].alias("end"))

    def redact(code_points: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substring(
                code_points, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(_UTF32_BOM), part), "UTF-32")

        def render_segment(edit: Column) -> Column:
            segment = concat(
                slice_text(edit["covered"], edit["start"]), edit["stand_in"]
            )
            return when(edit["end"] > edit["covered"], segment)

        suffix = slice_text(array_max(edits["end"]), length("text"))
        return concat_ws("", transform(edits, render_segment), suffix)

    # UTF-32 is fixed-width, so slicing needs no scan and stays cheap for texts with many spans.
    redacted = let(encode("text", "UTF-32"), redact)
    return {
        "text": when(edits.isNull(), col("text")).otherwise(redacted),
        "spans": coalesce(transform(edits, to_span), array()),
    }
