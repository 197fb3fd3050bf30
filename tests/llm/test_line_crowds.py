"""Tests for hot blocks of dissimilar lines that share a passage. The lines are synthetic."""

import random
from itertools import combinations

from pyspark.sql.functions import array, lit

from marketpanel.llm import simhash
from tests.llm.corpora import connected_components
from tests.llm.test_line_dedup import are_similar

MEMBERS_SCHEMA = (
    "node long, group long, main long, outline struct<length: int>, letter_counts array<short>, "
    "shares array<struct<count: long, block: long>>, line string, trigrams map<int, int>"
)


def make_anagrams(n_lines):
    """Generate lines with equal lengths and letter counts, so only edit distance separates them."""
    rng = random.Random(7)
    letters = "abcdefghijklmnopqrstuvwxyz"
    return [
        f"{''.join(rng.sample(letters, 26))} all rights reserved"
        for _ in range(n_lines)
    ]


def test_hot_block_finds_all_matches_without_materialising_all_pairs(
    table, monkeypatch
):
    originals = make_anagrams(300)
    texts = originals + [f"{line[:9]}0{line[10:]}" for line in originals[:60]]
    staged_counts, original_stage = [], simhash.stage

    def spy_stage(*args):
        staged_df = original_stage(*args)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(simhash, "stage", spy_stage)
    monkeypatch.setattr(simhash, "_CROWDED", 10)
    monkeypatch.setattr(simhash, "stretch_keys", lambda *_: array(lit(-1).cast("long")))
    edges_df = simhash.similar_lines(
        table("node long, line string", list(enumerate(texts))), 6, 0.8
    )
    groups = connected_components(range(len(texts)), edges_df.collect())
    assert groups == {node: node % len(originals) for node in range(len(texts))}
    assert max(staged_counts) < 20 * len(texts)


def test_tiles_connect_all_groups_with_similar_lines_in_shared_block(
    spark, monkeypatch
):
    blocks = {
        0: range(30),
        1: range(25),
        2: range(5, 29),
        3: range(22, 34),
        4: range(32, 37),
    }
    texts = [f"{make_anagrams(3)[node % 3]} {node:02}" for node in range(37)]
    groups = [0 if node % 3 == 0 and node < 15 else node for node in range(37)]
    rows = []
    for node, text in enumerate(texts):
        memberships = sorted(
            ((len(ns) + 1, b) for b, ns in blocks.items() if node in ns), reverse=True
        )
        rows.append(
            (
                node,
                groups[node],
                memberships[0][1],
                (len(text),),
                [2],
                memberships,
                text,
                None,
            )
        )

    monkeypatch.setattr(simhash, "_LINES_PER_TILE", 4)
    members_df = spark.createDataFrame(rows, MEMBERS_SCHEMA)
    actual = simhash._links_in_hot_blocks(members_df, lit(True), 0.8, ["a"]).collect()
    block_pairs = {pair for nodes in blocks.values() for pair in combinations(nodes, 2)}
    all_edges = {
        (i, j)
        for i, j in block_pairs
        if groups[i] != groups[j] and are_similar(texts[i], texts[j])
    }
    assert set(actual) <= all_edges
    assert {(groups[i], groups[j]) for i, j in actual} == {
        (groups[i], groups[j]) for i, j in all_edges
    }
    assert len(actual) < len(all_edges)
