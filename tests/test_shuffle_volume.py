"""Test that jobs over all bars minimize shuffles and keep each ticker's daily rows co-located."""

import math
import re

import pytest

from marketpanel import Inputs
from marketpanel.operators import rows
from marketpanel.operators.joins import sorted_lookup_join
from marketpanel.operators.overlap import overlap_components
from marketpanel.plans.analytics import comovement
from marketpanel.plans.analytics import jobs as analytics
from marketpanel.plans.audit import jobs as audit
from marketpanel.plans.audit import repair
from marketpanel.plans.ingest import jobs as ingest
from marketpanel.plans.ingest.bars import get_latest_versions_for_write, normalize_bars
from marketpanel.plans.models.forecast import read_examples
from marketpanel.plans.portfolio import jobs as portfolio
from marketpanel.plans.universe import steps
from marketpanel.streaming import jobs as streams
from tests import test_plans
from tests.feeds import make_bar, day, collect_rows, utc
from tests.test_plans import get_query_plan, get_shuffle_keys

as_if_large = test_plans.as_if_large
written_plans = test_plans.written_plans


@pytest.fixture
def data(land):
    bars = [
        make_bar("A", f"2024-0{n}-02", fetched=f"2024-0{n + 1}-01") for n in (1, 2, 4)
    ]
    csv_text = "Date,Close,Volume\n2024-01-02 00:00:00-05:00,11.0,5\n"
    return land(price_bars=bars, bar_files=[(1, "A", utc("2026-03-01"), csv_text)])


def find_shuffles(plan):
    return re.findall(r"Exchange (hash|range)partitioning", plan)


def test_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(rows, "ROWS_PER_PARTITION", 10)
    assert rows.repartition_for_sort(spark.range(95), "id").rdd.getNumPartitions() == 10


def test_bar_write_and_upsert_each_use_one_shuffle(spark, data, written_plans):
    merged = ingest.bars_upsert(spark, data)
    assert collect_rows(merged, "close", "origin") == [(10.0, "kept")] * 2 + [
        (11.0, "replaced")
    ]
    assert (
        find_shuffles(written_plans[0]) == find_shuffles(written_plans[-1]) == ["range"]
    )


def test_repairs_are_applied_without_shuffle_by_date(table):
    day1, day2 = day("2024-01-02"), day("2024-01-03")
    bars = [(ticker, dt, 100.0, 5) for ticker in "ABC" for dt in (day1, day2)]
    daily_df = table("ticker string, date date, close double, volume long", bars)
    member_rows = [("A", "A", day2), ("B", "A", day2), ("C", "C", day2)]
    members_df = table("ticker string, instrument string, last_date date", member_rows)
    repair_rows = [("A", day1, None, "dropped"), ("C", day2, 1.0, "divided")]
    repair_log_df = table(
        "ticker string, date date, close double, repair string", repair_rows
    )
    history = repair.build_repaired_history(daily_df, members_df, repair_log_df)
    assert "ticker, date" not in get_shuffle_keys(get_query_plan(history))
    assert collect_rows(history) == [
        ("A", day1, "B", 100.0, 5, "none"),
        ("A", day2, "A", 100.0, 5, "none"),
        ("C", day1, "C", 100.0, 5, "none"),
        ("C", day2, "C", 1.0, 5, "divided"),
    ]


def test_bar_revisions_use_one_shuffle(spark, data):
    assert get_shuffle_keys(get_query_plan(audit.bar_revisions(spark, data))) == [
        "ticker, utc_month"
    ]


def test_streaming_merge_of_daily_bars_uses_one_shuffle(spark, data, written_plans):
    assert streams.stream_monthly_bars(spark, data).count() == 3
    merge_plans = [plan for plan in written_plans if "max(struct(fetched_at" in plan]
    assert merge_plans and all(find_shuffles(plan) == ["range"] for plan in merge_plans)


def test_merge_shuffles_time_of_day_and_preserves_timestamps(spark, data):
    versions = normalize_bars(Inputs(spark, data).price_bars())
    merged = get_latest_versions_for_write(versions)
    assert (
        "unix_micros(ts"
        in get_query_plan(merged).partition("Exchange rangepartitioning")[2]
    )
    assert sorted(merged.drop("month").collect()) == sorted(versions.collect())


def test_ranking_adds_no_shuffle_after_fills(spark, odd_data, written_plans):
    final_plan = get_query_plan(steps.sector_rank(spark, odd_data))
    assert not any("adj_close" in plan for plan in written_plans)
    assert "Exchange" not in final_plan.split("SortMergeJoin")[0]


def test_read_examples_partitions_daily_rows_by_ticker_and_month(
    spark, data, written_plans
):
    read_examples(Inputs(spark, data))
    assert get_shuffle_keys(written_plans[-1])[:2] == ["ticker", "ticker, month"]


def test_shared_tokens_are_found_with_one_shuffle(table, written_plans):
    tokens_df = table("owner int, token int", [(1, 1), (2, 1), (3, 2)])
    assert collect_rows(overlap_components(tokens_df, 1)) == [(1, 1), (2, 1)]
    assert get_shuffle_keys(written_plans[0]) == ["token"]


def test_attribution_never_shuffles_bars_by_date(spark, data, written_plans):
    final_plan = get_query_plan(portfolio.return_attribution(spark, data))
    assert "ticker, date" not in get_shuffle_keys("".join([final_plan, *written_plans]))


def test_sorted_lookup_join_matches_inner_join(table):
    fact_df = table("key int, a int", [(2, 1), (2, 1), (1, None), (None, 3), (4, 4)])
    lookup_df = table("key int, b int", [(1, 7), (2, None), (None, 8), (5, 9)])
    assert collect_rows(
        sorted_lookup_join(fact_df, lookup_df, ["key"])
    ) == collect_rows(fact_df.join(lookup_df, "key"))


def test_batch_of_newer_deliveries_skips_anti_join_with_stored_rows(
    spark, data, written_plans
):
    assert streams.stream_panel(spark, data).count() == 3
    assert "LeftAnti" not in "".join(written_plans)


def test_correlated_pairs_use_quantized_search_and_exact_verification(
    spark, data, table
):
    assert (
        get_shuffle_keys(get_query_plan(analytics.monthly_returns(spark, data)))[-1]
        == "ticker, month"
    )
    angles = {"A": 0, "B": math.acos(0.99 + 1e-9), "C": -math.acos(0.99 - 1e-9)}
    vectors = [
        (ticker, [math.cos(angle), math.sin(angle)]) for ticker, angle in angles.items()
    ]
    pairs_df = comovement.find_correlated_pairs(
        table("ticker string, vector array<double>", vectors), 0.99
    )
    assert "smallint" in get_query_plan(pairs_df)
    assert collect_rows(pairs_df) == [("A", "B", pytest.approx(0.99 + 1e-9, abs=1e-14))]


def test_valid_bars_are_shuffled_once_by_ticker_and_month(spark, data, written_plans):
    audit.bar_validation(spark, data)
    assert get_shuffle_keys(written_plans[0]) == ["ticker, utc_month"]
