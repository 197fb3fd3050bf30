"""Tests for cheap edit distance bounds that prune dissimilar pairs. The lines are synthetic."""

import random

from pyspark.sql.functions import col, lit, raise_error, struct

from marketpanel.llm import simhash
from marketpanel.llm.letters import (
    letter_count_fields,
    edit_distance_lower_bound,
    letter_counts,
)
from tests.llm.corpora import random_text
from tests.llm.test_line_dedup import edit_distance


def test_affix_bound_rejects_lines_sharing_only_a_passage(table, monkeypatch):
    passage = random_text(1, 60)
    left = random_text(2, 80)[:300]
    right = random_text(3, 80)[:300]
    templates = ("{0} {1}", "{1} {0}", "{1} {0} {1}")
    rows = [
        (template.format(passage, left), template.format(passage, right))
        for template in templates
    ]
    monkeypatch.setattr(
        simhash, "_edits_by_piece", lambda _: raise_error("measured").cast("int")
    )
    is_similar = simhash.within_edit_similarity(col("a"), col("b"), 0.8)
    assert (
        table("a string, b string", rows).select(is_similar).collect() == [(False,)] * 3
    )


def test_affix_bound_never_exceeds_edit_distance(table):
    rng = random.Random(6)

    def random_string(max_length):
        return "".join(rng.choices("abcdefgé🙂 ", k=rng.randint(1, max_length)))

    passages = [random_string(150) for _ in range(400)]
    pairs = [
        [random_string(40) + passage + random_string(40) for _ in "ab"]
        for passage in passages[:200]
    ]
    pairs += [
        (random_string(60) + passage, random_string(60) + passage)
        for passage in passages[200:]
    ]
    rows = [(a, b, int(edit_distance(a, b))) for a, b in pairs]
    df = table("a string, b string, edits int", rows)
    assert df.where(simhash._affix_distance_exceeds(df.a, df.b, df.edits)).isEmpty()
    assert not df.where(
        simhash._affix_distance_exceeds(df.a, df.b, df.edits - 1)
    ).isEmpty()


def test_letter_count_overflow_counts_as_other_characters(table):
    pairs_df = table(
        "a string, b string", [("é" * 40_000 + "bb", "é" * 32_000 + "b" * 8_002)]
    )
    counts_df = pairs_df.select(
        *(letter_counts(col(name), ["é", "b"]).alias(name) for name in "ab")
    )
    assert counts_df.collect() == [([32_767, 2], [32_000, 8_002])]
    length = lit(40_002).alias("length")
    outlines = (
        struct(length, *letter_count_fields(length, col(name), 2)) for name in "ab"
    )
    assert counts_df.select(edit_distance_lower_bound(*outlines, 2)).collect() == [
        (8_000,)
    ]
