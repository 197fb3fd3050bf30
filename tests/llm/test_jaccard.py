"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketpanel.llm.groups import find_local_roots
from marketpanel.llm.jaccard import JaccardJoin
from marketpanel.llm.voronoi import SplitConfig, join_regions
from tests.llm.corpora import (
    replace_words,
    min_component_ids,
    connected_components,
    edge_case_rows,
    random_text,
)
from tests.llm.results import count_rows

TINY_TILES = SplitConfig(
    pivots=3, leaf_residents=3, max_levels=3, tile_pivots=8, tile_shingles=3000
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def find_similar_pairs(sets):
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 75 * len(a | b)
    ]


def make_corpus():
    base_text = random_text(1, 150)
    passage = random_text(2, 100)
    chain = random_text(3, 400).split()
    threshold_words = random_text(4, 44).split()
    texts = [
        *(replace_words(base_text, n, n % 6) for n in range(70)),
        *(f"{passage} {random_text(100 + n, 8 + n % 25)}" for n in range(50)),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 12)),
        *(" ".join(threshold_words[:length]) for length in (44, 34, 26)),
        *(
            "Few words",
            "few\n\tWORDS",
            "few words more",
            "É",
            "é",
            "a a a a a",
            "a a a a a a a",
        ),
        replace_words(random_text(908, 60_000), 1, 500),
        replace_words(random_text(904, 30), 0, 0),
    ]
    random.Random(0).shuffle(texts)
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)] + edge_case_rows()


def test_components_pairs_and_representatives_match_brute_force(documents):
    rows = make_corpus()
    ids = [row[0] for row in rows]
    sets = [shingles(row[1]) for row in rows]
    edges = find_similar_pairs(sets)
    components = min_component_ids(ids, edges)
    classes = min_component_ids(ids, [(i, j) for i, j in edges if sets[i] == sets[j]])
    join = JaccardJoin(documents(rows), splitting=TINY_TILES)

    actual = count_rows(
        join.components(), "doc_id", "n_shingles", "component_id", "class_id"
    )
    assert actual == Counter(zip(ids, map(len, sets), components, classes))

    pairs = {
        tuple(sorted((classes[i], classes[j]))) for i, j in edges if sets[i] != sets[j]
    }
    assert count_rows(join.pairs(), "class_id", "other_id") == Counter(pairs)

    roots = set(connected_components(range(len(rows)), edges).values())
    assert count_rows(join.one_per_group(), "doc_id") == Counter(
        (components[r],) for r in roots
    )


def join_as_one_region(table, sets, split_config, every_pair):
    rows = [
        (0, node, len(shingle_set), sorted(shingle_set))
        for node, shingle_set in enumerate(sets)
    ]
    nodes_df = table("region long, node long, size long, shingles array<long>", rows)
    members_df = nodes_df.drop("shingles")
    shingles_df = nodes_df.select("node", "shingles")
    return join_regions(
        members_df, shingles_df, Fraction(3, 4), split_config, every_pair
    ).collect()


def test_pivot_partitioning_finds_all_similar_pairs_at_varied_distances(table):
    rng = random.Random(5)
    centres = [set(rng.sample(range(60), 24)) for _ in range(5)]
    sets = [rng.choice(centres) ^ set(rng.sample(range(60), n % 9)) for n in range(250)]
    edges = join_as_one_region(table, sets, TINY_TILES, every_pair=True)
    assert {tuple(sorted(edge)) for edge in edges} == set(find_similar_pairs(sets))


def test_near_duplicate_cluster_avoids_pair_explosion(table):
    sets = [{*range(50), 100 + i} for i in range(2000)]
    edges = join_as_one_region(
        table, sets, SplitConfig(tile_shingles=10_000), every_pair=False
    )
    assert set(connected_components(range(2000), edges).values()) == {0}
    assert len(edges) < 2 * len(sets)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, "", "a")]], ids=["none", "wordless"]
)
def test_handles_corpora_without_words(documents, rows):
    actual = count_rows(
        JaccardJoin(documents(rows)).components(), "n_shingles", "component_id"
    )
    assert actual == Counter((0, row[0]) for row in rows)


@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))),
    st.permutations(range(20)),
)
def test_local_roots_are_minimum_reachable_nodes(edges, nodes):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    expected = connected_components(nodes, [(nodes[i], nodes[j]) for i, j in edges])
    assert find_local_roots(np.array(nodes), src, dst).tolist() == list(
        expected.values()
    )
