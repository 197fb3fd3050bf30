"""Tests for the trigram lower bound against exact edit distance, using synthetic junk lines."""

import random

from pyspark.sql.functions import col, length, lit, struct

from marketpanel.llm import simhash
from marketpanel.llm.trigrams import trigram_edit_lower_bound, trigram_counts
from tests.llm.test_line_dedup import edit_distance


def test_trigram_bound_never_exceeds_edit_distance(table):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé🙂 ", k=rng.randint(4, 30))) for _ in range(600)]
    rows = [
        *zip(texts[::2], texts[1::2]),
        *((text, f"{text[:2]}𝔵{text[3:]}") for text in texts),
    ]
    pairs_df = table(
        "a string, b string", [*rows, ("ab " * 10, "ba " * 10), ("aaaa", "aaaa")]
    )

    def build_trigram_profile(col_name):
        fields = length(col_name).alias("length"), trigram_counts(col(col_name)).alias(
            "trigrams"
        )
        return struct(*fields)

    bounds = pairs_df.select(
        "*",
        trigram_edit_lower_bound(
            build_trigram_profile("a"), build_trigram_profile("b")
        ),
    ).collect()
    assert all(0 <= bound <= edit_distance(a, b) for a, b, bound in bounds)
    assert ("ab " * 10, "ba " * 10, 10) in bounds


def test_repetitive_anagram_lines_are_pruned_before_edit_distance_check(
    table, monkeypatch
):
    line, anagram = (
        " ".join(["the"] * 8 + [word] * 200) for word in ("listen", "silent")
    )
    varied_line = " ".join(f"listen{n}" for n in range(160))
    lines = [line, anagram, f"now {line}", varied_line, f"now {varied_line}"]
    lines_df = table("node long, line string", list(enumerate(lines)))
    candidates_df = table("node long, other long", [(0, 1), (0, 2), (1, 2), (3, 4)])
    monkeypatch.setattr(simhash, "within_edit_similarity", lambda *_: lit(True))
    verified_df = simhash._verified(candidates_df, lines_df, 0.8, list("listen"))
    assert sorted(verified_df.collect()) == [(0, 2), (3, 4)]
