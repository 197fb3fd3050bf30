"""Test the generic operators against pure Python references on random data with one skewed key."""

import itertools
import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketpanel.functions.dates import month_start
from marketpanel.operators import fills, rows
from marketpanel.operators.asof import join_as_of
from marketpanel.operators.components import connected_components
from marketpanel.operators.ordered import (
    OrderedGroups,
    with_descending_rank,
    with_row_number,
)
from marketpanel.operators.overlap import overlap_components
from tests.feeds import day, collect_rows

DAYS = [day("1969-11-20") + timedelta(n) for n in range(150)]


def label_connected_components(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    labels = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels


@pytest.mark.parametrize("backward", [True, False])
def test_fills_use_nearest_match_within_key(table, backward):
    rng = random.Random(1)
    series = {dt: rng.choice([None, rng.random()]) for dt in rng.sample(DAYS, 40)}
    records = [
        (rng.choice(["hot", f"k{rng.randrange(40)}"]), rng.choice(DAYS))
        for _ in range(500)
    ]

    def get_expected(key, as_of):
        matched_dates = [
            d for k, d in records if k == key and series.get(d) is not None
        ]
        backfill_date = min(matched_dates, default=None) if backward else None
        return series.get(
            max((d for d in matched_dates if d <= as_of), default=backfill_date)
        )

    left = table("key string, date date", records)
    right = table("date date, x double", series.items())
    masks = left.groupBy("key", month_start().alias("month")).agg(
        fills.day_mask().alias("days")
    )
    plan = fills.plan_fills(
        fills.match_days(masks, right, ["x"]), ["key"], ["x"], backward
    )
    filled = fills.apply_fills(left, plan, right, ["key"], ["x"])
    assert collect_rows(filled, "key", "date", "x") == [
        (*row, get_expected(*row)) for row in sorted(records)
    ]


def test_first_and_last_day_are_decoded_from_bitmask_for_all_ranges(table):
    day_ranges = list(itertools.combinations_with_replacement(range(1, 32), 2))
    masks = [
        (day("2024-01-01"), 2**last - 2 ** (first - 1)) for first, last in day_ranges
    ]
    bounds_df = table("month date, days bigint", masks).select(
        F.day(fills.first_day(col("days"))), F.day(fills.last_day(col("days")))
    )
    assert collect_rows(bounds_df.toDF("first", "last")) == day_ranges


@pytest.mark.parametrize("n_observations", [0, 12])
def test_as_of_join_uses_latest_value_with_unbounded_lookback(table, n_observations):
    rng = random.Random(2)
    observation_dates = sorted(rng.sample(DAYS[20:-20], n_observations))
    series = [(dt, rng.choice([None, rng.random()])) for dt in observation_dates]

    def get_expected(as_of):
        return next(
            (x for d, x in reversed(series) if d <= as_of and x is not None), None
        )

    dates_df = table("date date", zip([*DAYS, None]))
    joined = join_as_of(dates_df, table("date date, x double", series), ["x"])
    assert collect_rows(joined) == [(dt, get_expected(dt)) for dt in DAYS] + [
        (None, None)
    ]


def test_windows_cross_slice_boundaries_in_large_group(table, many_slices):
    rng = random.Random(3)
    records = [(rng.choice(["hot", "hot", None, f"k{n % 50}"]), n) for n in range(400)]
    groups = OrderedGroups.of(table("key string, n int", records), ["key"], ["n"])
    assert groups.sliced.where("key = 'hot'").select("_slice").distinct().count() > 2

    filtered = groups.where(~col("n").between(100, 300))
    result = filtered.with_previous("before", ["n"]).with_next("after", ["n"])
    result = result.with_total_before("total", col("n")).rows
    for key, n, before, after, total in result.collect():
        group_values = [m for k, m in records if k == key and not 100 <= m <= 300]
        assert (before and before.n) == max(
            (m for m in group_values if m < n), default=None
        )
        assert (after and after.n) == min(
            (m for m in group_values if m > n), default=None
        )
        assert total == sum(m for m in group_values if m < n)
    assert result.count() == 199


def test_row_numbers_are_global_without_partition_keys(table, many_slices):
    names = [f"n{i}" for i in range(200)]
    numbered = with_row_number(
        table("name string", zip(names)), "position", [], ["name"]
    )
    assert collect_rows(numbered, "position", "name") == list(
        enumerate(sorted(names), start=1)
    )


@pytest.mark.parametrize("average_ties", [False, True])
def test_descending_rank_counts_greater_values(table, many_slices, average_ties):
    rng = random.Random(4)
    records = [
        (n % 2, rng.choice([None, 0.0, float(rng.randrange(60))])) for n in range(300)
    ]
    df = table("key int, x double", records)
    ranked = collect_rows(with_descending_rank(df, "rank", ["key"], "x", average_ties))
    assert len(ranked) == len(records)
    for key, x, rank in ranked:
        group_values = sorted(
            (y for k, y in records if k == key and y is not None), reverse=True
        )
        tie_offset = (group_values.count(x) - 1) / 2 if average_ties else 0
        assert rank == (None if x is None else group_values.index(x) + 1 + tie_offset)


def test_connected_components_handles_chains_stars_and_loops(table):
    rng = random.Random(5)
    chain = rng.sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((300, n) for n in range(200, 280)),
        (400, 400),
    ]
    edges += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)]
    components = connected_components(table("one int, other int", edges))
    assert collect_rows(components) == sorted(label_connected_components(edges).items())


def test_overlaps_are_found_when_each_token_also_has_lower_id_owner(table):
    rng = random.Random(6)
    tokens = {owner: {0, *rng.sample(range(1, 60), 6)} for owner in range(60)}
    tokens |= {100 + i: {0, 100, 101, 102, 103} for i in range(40)}
    tokens |= {200: {200, 201}, 201: {202, 203}} | dict.fromkeys(
        [202, 203], set(range(200, 204))
    )
    tokens |= {300: {300, 301}, 301: {302, 303}}
    tokens |= {310 + i: {*range(300, 304), *range(310, 314)} for i in range(9)}
    tokens |= {320 + i: {*range(300, 304), *range(320, 324)} for i in range(9)}
    edges = [
        (a, b)
        for a, b in itertools.combinations(tokens, 2)
        if len(tokens[a] & tokens[b]) >= 4
    ]
    records = [
        (owner, token) for owner, token_set in tokens.items() for token in token_set
    ]
    components = overlap_components(table("owner int, token int", records), 4)
    assert (202, 203) in edges and (310, 320) in edges
    assert collect_rows(components) == sorted(label_connected_components(edges).items())


def test_overlaps_are_found_in_sparse_graph_with_frequent_tokens(table, monkeypatch):
    monkeypatch.setattr("marketpanel.operators.overlap._HOLDERS_PER_TILE", 10)
    rng = random.Random(4)
    token_weights = [1 / (rank + 5) for rank in range(80)]
    tokens = {
        owner: set(rng.choices(range(80), token_weights, k=14)) for owner in range(200)
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(tokens, 2)
        if len(tokens[a] & tokens[b]) >= 7
    ]
    records = [
        (owner, token) for owner, token_set in tokens.items() for token in token_set
    ]
    components = overlap_components(table("owner int, token int", records), 7)
    assert 10 < len(edges) < 400
    assert collect_rows(components) == sorted(label_connected_components(edges).items())


def test_as_of_join_handles_multi_year_gaps_without_daily_rows(table):
    observations = [
        (date(2020, 6, 1), 1.0),
        (date(2023, 3, 1), 2.0),
        (date(9024, 1, 1), 3.0),
    ]
    expected = [
        (date(2020, 5, 31), None),
        (date(2020, 12, 31), 1.0),
        (date(2022, 7, 1), 1.0),
        (date(2023, 2, 28), 1.0),
        (date(9023, 12, 31), 2.0),
        (date(9999, 1, 1), 3.0),
    ]
    dates_df = table("date date", [row[:1] for row in expected])
    assert (
        collect_rows(
            join_as_of(dates_df, table("date date, x double", observations), ["x"])
        )
        == expected
    )


def test_rows_are_repeated_in_chunks(table, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_CHUNK", 3)
    copies = rows.repeat_rows(table("n int", [(0,), (1,), (3,), (7,)]), "n", "copy_no")
    assert collect_rows(copies) == [
        (n, copy_no) for n in (1, 3, 7) for copy_no in range(n)
    ]
