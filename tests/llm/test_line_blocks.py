"""Tests that overlapping blocks avoid redundant candidate pairs. The lines are synthetic."""

import re
from itertools import combinations, product

from pyspark.sql.functions import col, lit, struct

from marketpanel.llm import simhash

MEMBERS_SCHEMA = (
    "node long, group long, main long, outline struct<length: int>, letter_counts array<short>, "
    "shares array<struct<count: long, block: long>>"
)


def test_overlapping_blocks_share_secondary_leaders(table):
    cluster, blocks = range(1, 401), range(20)
    rows = [
        (node, block, 0, 401 - block) for block in blocks for node in cluster[block:]
    ]
    members_df = table("node long, block long, leader long, count long", rows)
    outlines_df = members_df.select(
        "node", struct(lit(9).alias("length")).alias("outline")
    ).distinct()
    empty_df = table("node long, other long", [])
    candidates_df = simhash._candidates_with_secondary_leaders(
        members_df, outlines_df, empty_df, empty_df, lit(True)
    )
    assert len(cluster) <= candidates_df.count() < 20 * len(cluster)


def test_lines_sharing_main_block_pair_only_there_without_losing_pairs(
    spark, monkeypatch
):
    blocks = {
        0: range(30),
        1: range(25),
        2: range(5, 29),
        3: range(22, 34),
        4: range(32, 37),
    }
    groups = {node: 0 if node < 4 else node for node in range(37)}
    memberships = {
        n: [(len(ns), block) for block, ns in blocks.items() if n in ns] for n in groups
    }
    rows = [
        (n, groups[n], max(memberships[n])[1], (9,), [9], memberships[n])
        for n in groups
    ]
    probe_rows = []
    original_candidates_in_tiles = simhash._candidates_in_tiles

    def spy_candidates_in_tiles(members_df, is_probe, *args):
        probe_rows.extend(members_df.where(is_probe).select("block", "node").collect())
        return original_candidates_in_tiles(members_df, is_probe, *args)

    monkeypatch.setattr(simhash, "_candidates_in_tiles", spy_candidates_in_tiles)
    monkeypatch.setattr(simhash, "_CROWDED", 10)
    monkeypatch.setattr(simhash, "_LINES_PER_SALT", 7)
    members_df = spark.createDataFrame(rows, MEMBERS_SCHEMA)
    actual = simhash._candidates_across_groups(
        members_df, lit(True), 0.8, ["a"]
    ).collect()
    block_pairs = {pair for nodes in blocks.values() for pair in combinations(nodes, 2)}
    assert sorted(actual) == sorted(
        (i, j) for i, j in block_pairs if groups[i] != groups[j]
    )
    assert {block for block, _ in probe_rows} == {0, 3, 4}


def test_tile_self_join_reuses_shuffle_exchange(table):
    rows = [(node, block, 6) for node, block in product(range(6), range(2))]
    members_df = table("node long, block long, count long", rows)
    pairs_df = simhash._candidates_in_tiles(
        members_df, col("node") > 3, struct("node"), lit(True)
    )
    assert sorted(pairs_df.collect()) == [
        (i, j) for i, j in combinations(range(6), 2) if j > 3
    ]
    plan = pairs_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange .*hashpartitioning\(block", plan)
