"""Tests for audits, selection reasons and risk metrics using small, hand-verifiable examples."""

import math
import statistics

import pytest
from pytest import approx

from marketpanel import Period, Screen
from marketpanel.plans.analytics import jobs as analytics
from marketpanel.plans.audit import jobs as audit
from marketpanel.plans.universe import jobs as universe
from tests.feeds import (
    BILLION,
    make_bar,
    day,
    macro_files,
    make_profile,
    collect_rows,
    collect_values,
    weekdays,
)

DAYS = weekdays("2024-01-01", "2024-12-31")
SHORT_SCREEN = Screen(min_days=2)


def make_daily_bars(ticker, closes, first=0, **bar_kwargs):
    """Build one bar per close on consecutive weekdays, starting at `DAYS[first]`."""
    return [
        make_bar(ticker, date, close, **bar_kwargs)
        for date, close in zip(DAYS[first:], closes)
    ]


def test_gap_counts_only_trading_days_of_same_market(spark, land):
    bars = make_daily_bars("A", [1, None, None, None, 1]) + make_daily_bars(
        "B", [1, None, 1, 1, 1], first=1
    )
    bars += make_daily_bars("C.l", [1, 1, 1, None, 1])
    gaps_df = audit.history_gaps(spark, land(price_bars=bars))
    assert collect_rows(gaps_df) == [("A", "US", DAYS[0], DAYS[4], 2)]


def test_five_equal_closes_form_stale_run_ignoring_nulls(spark, land):
    bars = make_daily_bars("A", [1, 1, 1, 1, 2, 2, None, 2])
    bars += make_daily_bars("A", [2], first=8, volume=0) + make_daily_bars(
        "A", [2], first=9, volume=None
    )
    runs_df = audit.stale_price_runs(spark, land(price_bars=bars))
    assert collect_rows(runs_df) == [("A", DAYS[4], DAYS[9], 2.0, 5, 3)]


def test_exactly_double_or_half_the_median_is_not_a_spike(spark, land):
    bars = make_daily_bars("A", [10, 20, 10, 5, 10]) + make_daily_bars(
        "B", [4, 10, 12, 23]
    )
    assert collect_rows(audit.price_spikes(spark, land(price_bars=bars))) == [
        ("B", DAYS[0], 4.0, 11.0, 4 / 11, "low"),
        ("B", DAYS[3], 23.0, 11.0, 23 / 11, "high"),
    ]


def test_instrument_history_repairs_bars_and_prefers_latest_symbol(spark, land, store):
    old_closes = [100.0] * 30
    new_closes = [100.0] * 30
    old_closes[1], new_closes[3], new_closes[28] = 5000.0, 4999.0, 2.0
    data = land(
        price_bars=make_daily_bars("OLD", old_closes)
        + make_daily_bars("RENAMED", new_closes, first=5)
    )
    history = collect_rows(audit.instrument_history(spark, data, store=store))
    assert [row[:2] for row in history] == [("RENAMED", date) for date in DAYS[:35]]
    assert [row[3] for row in history] == [100, 50, *[100] * 31, 200, 100]
    assert [n for n, row in enumerate(history) if row[2] == "OLD"] == [0, 1, 2, 3, 4, 8]
    assert {n: row[5] for n, row in enumerate(history) if row[5] != "none"} == {
        1: "divided",
        33: "multiplied",
    }
    repair_log = collect_rows(
        store.read(audit.REPAIRS_TABLE), "original_close", "repair"
    )
    assert repair_log == [(2, "multiplied"), (4999, "dropped"), (5000, "divided")]


def test_macro_fill_audit_counts_values_by_source(spark, land):
    data = land(
        price_bars=[make_bar("A", DAYS[n]) for n in (0, 1, 1, 2, 5)],
        macro_files=macro_files(us={DAYS[1]: 1.0, DAYS[3]: 2.0}),
    )
    assert collect_rows(audit.macro_fill_audit(spark, data)) == [
        ("A", "uk_cpi", 0, 0, 0, 5, 5, None),
        ("A", "us_inflation_exp", 2, 2, 1, 0, 2, 6),
    ]


def test_audit_report_matches_symbols_exactly(spark, land):
    data = land(
        price_bars=make_daily_bars("A", [1]) + make_daily_bars("B", [1]),
        instrument_profiles=[
            make_profile("A", {"sector": None}),
            make_profile("B", {}),
        ],
        ticker_list=[("A",), ("b",), ("b",), (None,), (None,)],
    )
    assert collect_rows(audit.audit_report(spark, data)) == [
        ("missing", "b"),
        ("missing", None),
        ("unexpected", "B"),
        ("unknown_sector", "B"),
    ]


def test_override_audit_reports_each_rule_status(spark, land):
    rules = [("A", "ETF", 1), ("A", "ETF", 1), ("A", "Energy", 1), ("B", "Energy", 5)]
    rules += [("C", "Energy", 1), ("D", "Energy", 1)]
    data = land(
        price_bars=[row for ticker in "ABC" for row in make_daily_bars(ticker, [1, 2])],
        instrument_profiles=[
            make_profile(ticker, {"sector": sector})
            for ticker, sector in (("A", "Energy"), ("B", "Energy"), ("C", None))
        ],
        sector_overrides=rules,
    )
    assert collect_rows(universe.override_audit(spark, data)) == [
        ("A", "ETF", 1, 2, "Energy", "replaces", 2),
        ("A", "Energy", 1, 1, "Energy", "shadowed", 0),
        ("B", "Energy", 5, 1, "Energy", "redundant", 0),
        ("C", "Energy", 1, 1, None, "fills", 2),
        ("D", "Energy", 1, 1, None, "no_ticker", 0),
    ]


class TestOneAssetForEachReason:
    """Three firms tie at every threshold and compete for one sector slot and one spare slot."""

    FIRMS = {
        "A": ("Energy", 15 * BILLION, 250_000, 2, "selected"),
        "B": ("Energy", 15 * BILLION, 250_000, 2, "over_quota"),
        "C": ("Energy", 15 * BILLION, 250_000, 2, "over_quota"),
        "D": ("Energy", 15 * BILLION - 1, 1, 2, "too_small"),
        "E": ("Energy", 99 * BILLION, 249_999, 2, "illiquid"),
        "F": (None, 1, 1, 2, "no_sector"),
        "G": (None, 1, 1, 1, "short_history"),
        "H.L": (None, 3_500_000_000, 250_000, 2, "no_quota"),
    }

    @pytest.fixture
    def data(self, land):
        bars, profiles = [], []
        for ticker, (sector, market_cap, volume, n_days, _) in self.FIRMS.items():
            bars += make_daily_bars(ticker, [1] * n_days, first=1, volume=volume)
            profiles.append(
                make_profile(ticker, {"sector": sector, "marketCap": market_cap})
            )
        quotas = [("US", "Energy", 1), ("US", "Utilities", 1), ("UK", "Energy", 5)]
        return land(price_bars=bars, instrument_profiles=profiles, sector_quotas=quotas)

    def test_selection_reasons(self, spark, data):
        reasons_df = universe.selection_reasons(spark, data, screen=SHORT_SCREEN)
        ranks = [1, 2, 3, *[None] * 5]
        expected = [
            (ticker, firm[-1], rank)
            for (ticker, firm), rank in zip(self.FIRMS.items(), ranks)
        ]
        assert collect_rows(reasons_df, "ticker", "reason", "sector_rank") == expected

    def test_quota_usage(self, spark, data):
        assert collect_rows(universe.quota_usage(spark, data, screen=SHORT_SCREEN)) == [
            ("UK", "Energy", 5, 0, 0, 5, None, None),
            ("UK", None, 0, 1, 0, 0, None, 3_500_000_000),
            ("US", "Energy", 1, 3, 1, 0, 15 * BILLION, 15 * BILLION),
            ("US", "Utilities", 1, 0, 0, 1, None, None),
        ]

    def test_unused_quota_is_reallocated_within_same_market(self, spark, data):
        selected_df = universe.quota_reallocation(spark, data, screen=SHORT_SCREEN)
        assert collect_rows(selected_df, "ticker", "route") == [
            ("A", "quota"),
            ("B", "spare"),
        ]


def test_asset_at_thresholds_passes_only_equal_or_looser_screens(spark, land):
    data = land(
        price_bars=[make_bar("A", DAYS[1], volume=250_000)] * 1800,
        instrument_profiles=[
            make_profile("A", {"sector": "Energy", "marketCap": 7_500_000_000})
        ],
    )
    sensitivity_rows = collect_rows(universe.screen_sensitivity(spark, data))
    assert len(sensitivity_rows) == 108
    assert [row for row in sensitivity_rows if row[4:] != (0, 0, 0)] == [
        (days, 50, volume, "US", 1, 1, 0)
        for days in (1260, 1800)
        for volume in (100_000, 250_000)
    ]


def test_universe_changes_reports_enter_move_and_exit(spark, land):
    data = land(
        price_bars=[make_bar("A", f"2024-0{month}-05") for month in (2, 3, 4)],
        instrument_profiles=[
            make_profile("A", {"sector": "Energy", "marketCap": 20 * BILLION}),
            make_profile("A", {"sector": "ETF"}, "2024-04-30"),
        ],
    )
    period = Period(day("2024-01-01"), day("2024-07-01"))
    changes_df = universe.universe_changes(
        spark, data, period=period, screen=Screen(min_days=1)
    )
    assert collect_rows(changes_df) == [
        (day("2024-02-01"), "A", "enter", None, None, "Energy", 1),
        (day("2024-04-01"), "A", "move", "Energy", 1, "ETF", 1),
        (day("2024-05-01"), "A", "exit", "ETF", 1, None, None),
    ]


def test_risk_metrics_for_three_returns(spark, land):
    data = land(
        price_bars=make_daily_bars("A", [100, 200, None, 150, 150])
        + make_daily_bars("B", [1, 1])
    )
    annualized_volatility = statistics.stdev([1, -0.25, 0]) * math.sqrt(252)
    (risk_row,) = collect_rows(analytics.asset_risk(spark, data))
    assert risk_row == approx(("A", 3, 63, annualized_volatility, 0.25, -0.25, -0.25))

    second_variance = 0.94 + 0.06 * 0.25**2
    ewma_df = analytics.ewma_volatility(spark, data).where("ticker = 'A'")
    expected = [
        math.sqrt(252 * variance)
        for variance in (1, second_variance, 0.94 * second_variance)
    ]
    assert collect_values(ewma_df, "volatility", "date") == approx(expected)


def test_liquidity_looks_back_89_days_and_counts_zeros_but_not_nulls(spark, land):
    volumes = {
        "2023-12-31": None,
        "2024-01-01": 500_000,
        "2024-03-30": 0,
        "2024-03-31": 30,
    }
    data = land(
        price_bars=[
            make_bar("A", date, volume=volume) for date, volume in volumes.items()
        ]
    )
    assert [
        row[2:] for row in collect_rows(analytics.rolling_liquidity(spark, data))
    ] == [
        (0, None, None, False),
        (1, 500_000, 500_000, True),
        (2, 250_000, 250_000, True),
        (2, 15, 15, False),
    ]


def test_beta_requires_60_paired_returns(spark, land):
    benchmark_returns = [0.01 * (n % 3 - 1) for n in range(60)]

    def make_closes(beta, alpha):
        return [
            math.prod(1 + alpha + beta * ret for ret in benchmark_returns[:n])
            for n in range(61)
        ]

    bars = make_daily_bars("BENCHX", make_closes(1, 0)) + make_daily_bars(
        "A", make_closes(2, 0.001)
    )
    bars += make_daily_bars("FLAT", make_closes(0, 0)) + make_daily_bars(
        "SHORT", make_closes(1, 0)[:60]
    )
    high_beta_row, flat_row = collect_rows(
        analytics.benchmark_beta(spark, land(price_bars=bars))
    )
    assert high_beta_row == approx(("A", 2024, 60, 2, 0.001, 1))
    assert flat_row == ("FLAT", 2024, 60, 0, 0, None)
