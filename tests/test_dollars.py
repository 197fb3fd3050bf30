"""Tests for exchange rates and USD-denominated jobs, with hand-computed expected values."""

import math

import pytest
from pytest import approx

from marketpanel import Period, Screen
from marketpanel.plans.analytics.jobs import horizon_returns
from marketpanel.plans.ingest import jobs as ingest
from marketpanel.plans.portfolio import jobs, valuation
from tests.feeds import make_bar, day, make_profile, make_rate, collect_rows

JANUARY = Period(day("2024-01-01"), day("2024-02-01"))
SCREEN = Screen(min_days=1, min_us_size=100, min_uk_size=100)


def test_invalid_redelivery_does_not_overwrite_valid_rate(spark, land, store):
    deliveries = [
        *[make_rate("2024-01-05", 1.2, "2024-02-01")] * 2,
        make_rate("2024-01-05", 1.3, "2024-03-01"),
        make_rate("2024-01-05", math.nan, "2024-04-01"),
        make_rate("2024-01-09", 0.0),
        make_rate("2024-01-04", None, currency="XXA"),
        make_rate("2024-01-07", 0.01, currency="GBp"),
    ]
    rates_df = ingest.daily_exchange_rates(
        spark, land(exchange_rates=deliveries), store=store
    )
    assert collect_rows(rates_df) == [
        *(("GBP", day(f"2024-01-0{n}"), 1.3, day("2024-01-05")) for n in (5, 6, 7)),
        ("GBp", day("2024-01-07"), 0.01, day("2024-01-07")),
    ]
    reasons = collect_rows(store.read(ingest.REJECTED_RATES_TABLE), "reason")
    assert reasons == [("missing",), ("not_finite",), ("not_positive",)]


@pytest.fixture
def market(land):
    """Write inputs where a London firm passes the size screen only in USD and a US firm fails it."""
    firms = {"A": (300, 10.0, 11.0), "B.L": (50, 500.0, 600.0), "C": (99, 10.0, 8.0)}
    return land(
        price_bars=[
            make_bar(ticker, date, close)
            for ticker, (_, *closes) in firms.items()
            for date, close in zip(("2024-01-31", "2024-02-29"), closes)
        ],
        instrument_profiles=[
            make_profile(ticker, {"sector": "Energy", "marketCap": market_cap})
            for ticker, (market_cap, *_) in firms.items()
        ],
        exchange_rates=[make_rate("2024-01-15", 2.0), make_rate("2024-02-15", 1.5)],
    )


def test_market_caps_are_screened_and_weighted_in_usd(spark, market):
    assert collect_rows(
        jobs.universe_in_dollars(spark, market, period=JANUARY, screen=SCREEN)
    ) == [
        (JANUARY.start, "A", "US", "Energy", 300.0, 10.0, 1, approx(0.75)),
        (JANUARY.start, "B.L", "UK", "Energy", 100.0, 10.0, 1, approx(0.25)),
    ]


def test_attribution_effects_sum_to_excess_return(spark, market):
    uk, us = collect_rows(
        jobs.return_attribution(spark, market, period=JANUARY, screen=SCREEN)
    )
    market_return = (30 - 10 - 19.8) / 499
    us_market_return = (30 - 19.8) / 399
    allocation_effect = (0.25 - 100 / 499) * (-0.1 - market_return)
    assert uk[:3] == (JANUARY.end, "UK", "Energy")
    assert uk[3:] == approx((0.25, 100 / 499, -0.1, -0.1, allocation_effect, 0))
    assert us[5:7] == approx((0.1, us_market_return)) and us[8] == approx(
        0.75 * (0.1 - us_market_return)
    )
    assert sum(uk[7:] + us[7:]) == approx(0.075 - 0.025 - market_return)


def test_strategy_without_priced_targets_stays_in_cash(spark, market):
    period = Period(JANUARY.start, day("2024-03-01"))
    values = jobs.strategy_backtest(
        spark, market, period=period, screen=SCREEN
    ).toPandas()
    values = values.set_index(["strategy", "date"]).value
    assert len(values) == 4 * 60 and (values["benchmark"] == 1e6).all()
    assert values["size", day("2024-02-14")] == approx(999_000)
    assert values["size", day("2024-02-15")] == approx(999_000 * (0.75 + 0.25 * 0.75))


def test_costs_apply_to_turnover_and_holdings_drift_between_rebalances(table):
    period = Period(day("2024-01-01"), day("2024-04-03"))
    closes = [("A", "2023-12-01", 10), ("A", "2024-02-10", 20), ("B", "2024-01-31", 5)]
    closes += [("C", "2024-03-01", 4), ("C", "2024-04-02", 2)]
    closes = table(
        "ticker string, date date, close double", [(t, day(d), c) for t, d, c in closes]
    )
    prices = valuation.build_daily_prices(
        closes, table("date date, rate double", []), period
    )
    targets = [
        ("01", "A", 0.2),
        ("01", "B", 0.2),
        ("01", "C", 0.6),
        ("03", "A", 1),
        ("03", "C", 1),
    ]
    targets = [
        (day(f"2024-{month}-01"), ticker, weight) for month, ticker, weight in targets
    ]
    targets = {"mine": table("month date, ticker string, weight double", targets)}
    values_by_date = {
        str(row[1]): row[2:]
        for row in collect_rows(valuation.values(targets, prices, period))
    }

    # The March month-end rebalance sells 1/6 of portfolio value in A and 1/3 in B, and buys 1/2 in C.
    pre_trade_value = 999_000 * 1.5
    assert values_by_date["2024-01-30"] == (1e6, 0, 1e6)
    assert values_by_date["2024-01-31"] == approx((999_000, 1000, 1e6))
    assert values_by_date["2024-02-29"] == approx((pre_trade_value, 0, pre_trade_value))
    assert values_by_date["2024-03-31"] == approx(
        (pre_trade_value * 0.999, pre_trade_value * 0.001, pre_trade_value)
    )
    assert values_by_date["2024-04-02"] == approx(
        (pre_trade_value * 0.999 * 0.75, 0, pre_trade_value)
    )


def test_holding_periods_overlap_and_london_months_require_exchange_rate(spark, land):
    closes = {2020: 100.0, 2021: 102.0, 2022: 51.0, 2023: 800.0}
    data = land(
        price_bars=[
            make_bar(t, f"{year}-06-01", closes[year])
            for t in ("A", "B.L")
            for year in closes
        ],
        exchange_rates=[make_rate("2022-06-30", 2.0), make_rate("2023-01-01", 1.0)],
    )
    assert collect_rows(horizon_returns(spark, data)) == [
        approx(("A", 1, 3, -0.5, 0.02, 800 / 51 - 1, 1, 1)),
        approx(("A", 3, 1, 1, 1, 1, 0, 1)),
        approx(("B.L", 1, 1, *[400 / 51 - 1] * 3, 0, 1)),
    ]
