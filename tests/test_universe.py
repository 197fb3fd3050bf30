"""Tests for universe screening, quota-based selection and persisted tables."""

from pathlib import Path

import pytest

from marketpanel import Screen
from marketpanel.config import STANDARD_SCREEN
from marketpanel.plans.universe import jobs, screening, selection
from marketpanel.sources import schemas
from tests.feeds import (
    BILLION,
    make_bar,
    day,
    make_profile,
    collect_rows,
    weekdays,
    write_inputs,
)

ASSETS_SCHEMA = (
    "ticker string, sector string, aum bigint, avg_volume double, n_days bigint"
)
SHORT_SCREEN = Screen(min_days=3)


def make_panel_rows(ticker, sector, daily_aum_billions):
    dates = weekdays("2024-01-01", "2024-12-31")
    return [
        (date, ticker, sector, 1.0, 300_000, 0.0, aum * BILLION, 2.0, None)
        for date, aum in zip(dates, daily_aum_billions)
    ]


def test_thresholds_are_inclusive_and_etfs_require_only_history(table):
    passing = [
        ("US", "Energy", 15 * BILLION, 250_000, 2300),
        ("UK.L", "Energy", 3_500_000_000, 250_000, 2300),
        ("NO_SECTOR.l", None, 3_500_000_000, 250_000, 2300),
        ("FUND", "ETF", None, None, 2300),
    ]
    failing = [
        ("SMALL", "Energy", 15 * BILLION - 1, 250_000, 2300),
        ("SMALL.L", "Energy", 3_499_999_999, 250_000, 2300),
        ("THIN", "Energy", 15 * BILLION, 249_999.9, 2300),
        ("YOUNG", "Energy", 15 * BILLION, 250_000, 2299),
        ("YOUNG_FUND", "ETF", 15 * BILLION, 250_000, 2299),
        ("NO_SECTOR", None, 15 * BILLION, 250_000, 2300),
        ("NO_SIZE", "Energy", None, 250_000, 2300),
    ]
    screened_df = table(ASSETS_SCHEMA, passing + failing).withColumn(
        "passes", screening.passes_screen(STANDARD_SCREEN)
    )
    expected = {asset[0]: asset in passing for asset in passing + failing}
    assert dict(collect_rows(screened_df, "ticker", "passes")) == expected


def test_quotas_limit_rows_in_select_rows_and_assets_in_select_assets(table):
    aum_by_ticker = {"A": 40, "B": 30, "C": 20, "D": 16}
    rows = [
        row
        for ticker, aum in aum_by_ticker.items()
        for row in make_panel_rows(ticker, "Utilities", [aum] * 5)
    ]
    panel_df = table(schemas.PANEL, rows)
    quotas = selection.Quotas(table(schemas.SECTOR_QUOTAS, [("US", "Utilities", 3)]))

    selected_rows_df = selection.select_rows(panel_df, quotas, SHORT_SCREEN)
    assert collect_rows(selected_rows_df) == [
        (*row, rank) for rank, row in enumerate(rows[:3], start=1)
    ]
    selected_assets_df = selection.select_assets(
        screening.aggregate_panel_assets(panel_df), quotas, SHORT_SCREEN
    )
    assert collect_rows(selected_assets_df, "sector_rank", "ticker") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_rows_are_screened_and_ranked_by_daily_aum(table):
    rows = make_panel_rows("A", "Energy", [10, 50, 20]) + make_panel_rows(
        "B", "Energy", [30, 10, 10]
    )
    quotas = selection.Quotas(table(schemas.SECTOR_QUOTAS, [("US", "Energy", 4)]))
    selected_df = selection.select_rows(
        table(schemas.PANEL, rows), quotas, SHORT_SCREEN
    )
    assert collect_rows(selected_df, "sector_rank", "ticker") == [
        (1, "A"),
        (2, "B"),
        (3, "A"),
    ]


def test_london_etfs_have_separate_quota(table):
    etfs = [
        (f"F{n}{suffix}", "ETF", n, 0.0, 2300)
        for n in range(25)
        for suffix in ("", ".L")
    ]
    quotas = selection.Quotas(table(schemas.SECTOR_QUOTAS, [("ETF", "ETF", 20)]))
    assert (
        selection.select_assets(
            table(ASSETS_SCHEMA, etfs), quotas, STANDARD_SCREEN
        ).count()
        == 40
    )


def test_rerunning_a_month_replaces_only_that_month(spark, land, store):
    bars = [make_bar("A", date) for date in weekdays("2024-01-01", "2024-03-29")]
    jobs.universe_monthly(
        spark, land(price_bars=bars), store=store, screen=SHORT_SCREEN
    )
    data_without_aum = land(
        price_bars=bars, instrument_profiles=[make_profile("A", {"sector": "Energy"})]
    )
    jobs.universe_monthly(
        spark,
        data_without_aum,
        store=store,
        screen=SHORT_SCREEN,
        months=[day("2024-02-01")],
    )
    stored_df = store.read(jobs.MONTHLY_UNIVERSE_TABLE)
    assert collect_rows(stored_df, "month", "ticker") == [
        (day("2024-01-01"), "A"),
        (day("2024-03-01"), "A"),
    ]
