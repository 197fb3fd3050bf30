"""Tests for audit side effects and approximations not covered by the reference SQL."""

import bisect
import math
import random

from marketpanel.plans.audit import deliveries, feeds, jobs
from marketpanel.plans.ingest.macro import parse_files
from marketpanel.sources.inputs import Inputs
from marketpanel.statements import load_statement
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import make_bar, make_macro_file, collect_rows, weekdays


def test_valid_and_quarantined_rows_reconcile_with_input(spark, land, store):
    valid_bar = make_bar("A", "2024-01-02", volume=0)
    duplicate_bar = make_bar("B", "2024-01-02")
    invalid_bar = make_bar("C", "2024-01-02 09:30", math.inf, None)
    jobs.bar_validation(
        spark,
        land(price_bars=[valid_bar, *[duplicate_bar] * 3, *[invalid_bar] * 2]),
        store=store,
    )
    assert collect_rows(store.read(deliveries.VALID_BARS_TABLE).drop("n_copies")) == [
        valid_bar,
        duplicate_bar,
    ]
    quarantined = (
        store.read(deliveries.QUARANTINED_BARS_TABLE)
        .select("ticker", "rules")
        .collect()
    )
    all_rules = ["close_invalid", "volume_missing", "not_midnight", "repeated"]
    assert (
        sorted(map(tuple, quarantined))
        == [("B", ["repeated"])] * 2 + [("C", all_rules)] * 2
    )


def test_hot_key_bar_revisions_match_sql_across_tasks(spark, land, many_slices):
    rng = random.Random(1)
    closes = [1.0, 1.0, None, math.nan]
    bars = [
        make_bar(
            ticker, "2020-01-02", rng.choice(closes), rng.choice([1, None]), fetch_date
        )
        for ticker, end_date in (("HOT", "2020-12-31"), ("A", "2020-01-15"))
        for fetch_date in weekdays("2020-01-03", end_date)
    ]
    data = land(price_bars=bars * 2)
    revisions_df = deliveries.find_revisions(
        Inputs(spark, data).price_bars(), rows_per_task=50
    )
    assert_same_rows(revisions_df, run_sql(load_statement("bar_revisions"), data))


def test_hot_key_macro_revisions_match_sql_across_file_batches(spark, land):
    rng = random.Random(2)
    days = weekdays("2020-01-01", "2020-01-10")
    files = [
        make_macro_file(
            file_id,
            "HOT",
            {
                date: rng.choice(["2.10", "2.1e0", "3", "."])
                for date in rng.sample(days, 4)
            },
            fetched=f"2021-01-0{rng.randrange(1, 9)}",
        )
        for file_id in range(40)
    ]
    data = land(macro_files=files)
    revisions_df = feeds.find_revised_observations(
        parse_files(Inputs(spark, data).macro_files()), 3
    )
    assert_same_rows(revisions_df, run_sql(load_statement("macro_revisions"), data))


def test_approx_percentiles_are_input_values_within_rank_tolerance(spark, odd_data):
    groups = run_sql(
        """SELECT exchange_tz, year(timezone(exchange_tz, ts)) AS year,
                  list(volume ORDER BY volume) AS volumes
           FROM price_bars WHERE volume >= 0 GROUP BY ALL""",
        odd_data,
    )
    volumes_by_group = {
        (row["exchange_tz"], row["year"]): row["volumes"] for row in groups.to_pylist()
    }
    estimates = collect_rows(jobs.volume_quantiles(spark, odd_data))
    assert len(estimates) == len(deliveries.PERCENTILES) * len(volumes_by_group)
    for exchange_tz, year, pct, n_rows, volume in estimates:
        volumes = volumes_by_group[exchange_tz, year]
        min_rank = bisect.bisect_left(volumes, volume) + 1
        max_rank = bisect.bisect_right(volumes, volume)
        tolerance = 0.001 * n_rows + 1
        assert n_rows == len(volumes) and min_rank <= max_rank
        assert min_rank - tolerance <= n_rows * pct / 100 <= max_rank + tolerance


def test_approx_active_ticker_counts_are_within_five_percent(spark, odd_data):
    exact_counts = run_sql(
        """SELECT exchange_tz, period, count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers
           FROM (SELECT *, timezone(exchange_tz, ts)::VARCHAR AS own FROM price_bars),
                unnest([own[:7], own[:4], 'all']) AS periods (period)
           WHERE volume > 0 GROUP BY ALL ORDER BY ALL""",
        odd_data,
    )
    estimates = collect_rows(jobs.active_ticker_counts(spark, odd_data))
    for estimate, row in zip(estimates, exact_counts.to_pylist(), strict=True):
        assert estimate[:3] == (row["exchange_tz"], row["period"], row["n_rows"])
        assert abs(estimate[3] - row["n_tickers"]) <= 0.05 * row["n_tickers"]
