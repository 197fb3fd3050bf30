"""Tests for optimisations that skip work in line deduplication. The lines are synthetic."""

import random

from pyspark.sql.functions import lit, raise_error, regexp_extract_all

from marketpanel.llm import simhash, stretches
from tests.llm.corpora import replace_words, connected_components, random_text


def test_skips_letter_counts_for_long_lines_outside_hot_blocks(table, monkeypatch):
    originals = [
        f"{random_text(1, 30)} {random_text(seed, 40)}" for seed in range(2, 6)
    ]
    texts = originals + [replace_words(line, 1, 2) for line in originals]

    def fail_if_evaluated(line, _):
        return raise_error(line).cast("array<short>")

    monkeypatch.setattr(simhash, "letter_counts", fail_if_evaluated)
    edges_df = simhash.similar_lines(
        table("node long, line string", list(enumerate(texts))), 6, 0.8
    )
    assert connected_components(range(8), edges_df.collect()) == {
        node: node % 4 for node in range(8)
    }


def test_matches_similar_lines_when_only_one_has_letter_counts(table):
    words = [f"word{n}" for n in range(16)]
    lines_df = table(
        "node long, line string", [(0, " ".join(words[1:])), (1, " ".join(words))]
    )
    assert lines_df.where(simhash._has_few_words()).select("node").collect() == [(0,)]
    candidates_df = table("node long, other long", [(0, 1)])
    assert simhash._verified(candidates_df, lines_df, 0.8, list("word")).collect() == [
        (0, 1)
    ]


def test_skipping_short_words_misses_no_substrings(table):
    rng = random.Random(8)
    words = ["".join(rng.choices("abé𝔵", k=rng.randint(1, 20))) for _ in range(200)]
    lines_df = table(
        "line string", [(f" {' '.join(rng.sample(words, 9))} ",) for _ in range(300)]
    )
    optimised, exhaustive = (
        regexp_extract_all("line", lit(pattern), 1)
        for pattern in (
            stretches._SUBSTRING_PATTERNS[2**31 - 1],
            "(?=( .{15}|[^ ]{16}))",
        )
    )
    assert lines_df.where(optimised != exhaustive).isEmpty()
