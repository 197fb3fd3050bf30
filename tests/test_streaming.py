"""Tests that streaming results match batch results regardless of order, batching or restarts."""

import os
import random
import time
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketpanel import STUDY_PERIOD, Inputs, Screen
from marketpanel.config import STANDARD_SCREEN
from marketpanel.statements import load_statement
from marketpanel.streaming import bars, jobs, macro, panel, universe
from tests.comparison import assert_same_rows, run_sql
from tests.feeds import (
    BILLION,
    UK_SERIES,
    US_SERIES,
    as_arrow,
    make_bar,
    day,
    make_macro_file,
    make_profile,
    collect_rows,
    utc,
    weekdays,
)

START = STUDY_PERIOD.start


@pytest.fixture
def arrivals(tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    return input_dir


def write_input_file(input_dir, consumer, rows):
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(as_arrow(consumer.schema, rows), input_dir / f"{file_index}.parquet")


def write_and_consume_file(input_dir, consumer, *rows):
    """Write one input file, run the consumer, and return its output table."""
    write_input_file(input_dir, consumer, rows)
    consumer.catch_up(str(input_dir))
    return consumer.store.read(consumer.name)


def make_failing_consumer(consumer, failing_batch_id):
    """Return a consumer that fails after writing the given batch, before Spark commits it."""

    def on_batch(batch_df, batch_id):
        consumer.on_batch(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise OSError("stopped")

    return replace(consumer, on_batch=on_batch)


BAR_STREAMS = {
    "daily_bars": (jobs.stream_daily_bars, lambda store, _: bars.daily_consumer(store)),
    "monthly_bars": (
        jobs.stream_monthly_bars,
        lambda store, _: bars.monthly_consumer(store),
    ),
    "trading_spells": (
        jobs.stream_trading_spells,
        lambda store, _: bars.sessions_consumer(store),
    ),
    "delivered_liquidity": (
        jobs.stream_ticker_liquidity,
        lambda store, _: bars.liquidity_consumer(store, START, STANDARD_SCREEN),
    ),
    "enriched_deliveries": (
        jobs.stream_panel,
        lambda store, inputs: panel.panel_consumer(store, inputs, START),
    ),
}


@pytest.mark.parametrize("result", BAR_STREAMS)
def test_restart_processes_out_of_order_bars_exactly_once(
    spark, land, store, arrivals, result
):
    rng = random.Random(1)
    rows = [
        make_bar(
            ticker,
            date,
            rng.choice([None, 1.0, 2.0, 3.0]),
            rng.choice([None, -1, 9]),
            fetched,
        )
        for ticker in ("A", "B.L")
        for fetched in ("2016-04-01", "2016-05-01")
        for date in rng.sample(weekdays("2015-12-20", "2016-03-31"), 20)
    ]
    rows = rng.sample(rows * 2, 2 * len(rows))
    data = land(price_bars=rows)
    job, make_consumer = BAR_STREAMS[result]
    consumer = make_consumer(store, Inputs(spark, data))
    for start in range(3):
        write_input_file(arrivals, consumer, rows[start::3])

    with pytest.raises(StreamingQueryException, match="stopped"):
        make_failing_consumer(consumer, 1).catch_up(str(arrivals), files_per_batch=1)
    resumed_df = job(spark, data, store=store, arrivals=str(arrivals))
    assert_same_rows(resumed_df, run_sql(load_statement(result), data))


def test_backfill_is_idempotent_and_stream_continues_from_it(
    spark, land, store, arrivals
):
    data = land(
        price_bars=[
            make_bar("A", "2024-01-02", fetched=f"2024-0{n}-01") for n in (2, 3, 4)
        ]
    )
    for _ in range(2):
        assert collect_rows(
            jobs.stream_trading_spells(spark, data, store=store), "n_rows"
        ) == [(3,)]
    updated_df = write_and_consume_file(
        arrivals, bars.sessions_consumer(store), make_bar("A", "2024-01-03")
    )
    assert collect_rows(updated_df, "n_rows") == [(4,)]


def test_consumes_file_modified_a_year_ago(store, arrivals):
    consumer = bars.sessions_consumer(store)
    write_and_consume_file(arrivals, consumer, make_bar("A", "2024-01-02"))
    write_input_file(arrivals, consumer, [make_bar("A", "2024-01-03")])
    a_year_ago = time.time() - timedelta(365).total_seconds()
    os.utime(arrivals / "1.parquet", (a_year_ago, a_year_ago))
    assert collect_rows(write_and_consume_file(arrivals, consumer), "n_rows") == [(2,)]


def test_backfill_ingests_new_rows_after_failure_and_after_completion(
    spark, land, store
):
    rows = [
        make_bar("A", "2024-01-02", fetched=f"2024-0{month}-15")
        for month in range(1, 10)
    ]
    with pytest.raises(StreamingQueryException, match="stopped"):
        history_df = Inputs(spark, land(price_bars=rows)).price_bars()
        make_failing_consumer(bars.sessions_consumer(store), 0).backfill(history_df)
    for new_bar in (make_bar("A", "2024-01-03", fetched="2026-01-01"), rows[0]):
        rows.append(new_bar)
        sessions_df = jobs.stream_trading_spells(
            spark, land(price_bars=rows), store=store
        )
        assert collect_rows(sessions_df, "n_rows") == [(len(rows),)]


@pytest.mark.parametrize(
    "name", [name for name in vars(jobs) if name.startswith("stream_")]
)
def test_empty_input_dir_produces_empty_table(spark, land, arrivals, name):
    result_df = getattr(jobs, name)(spark, land(), arrivals=str(arrivals))
    assert result_df.columns and result_df.isEmpty()


def test_revision_retracts_monthly_high_and_removes_empty_month(store, arrivals):
    consumer = bars.monthly_consumer(store)
    initial_bars = [
        make_bar("A", "2024-01-02", 1.0),
        make_bar("A", "2024-01-03", 9.0),
        make_bar("A", "2024-02-01", 5.0),
    ]
    assert collect_rows(
        write_and_consume_file(arrivals, consumer, *initial_bars), "high_close"
    ) == [(5.0,), (9.0,)]
    revised_bars = [
        make_bar("A", date, None, fetched="2026-03-01")
        for date in ("2024-01-03", "2024-02-01")
    ]
    assert collect_rows(
        write_and_consume_file(arrivals, consumer, *revised_bars), "high_close"
    ) == [(1.0,)]


def test_late_bar_merges_two_sessions(store, arrivals):
    def make_bar_at(**offset):
        return make_bar(
            "A",
            utc("2024-01-01").replace(tzinfo=None) + timedelta(**offset),
            zone="UTC",
        )

    consumer = bars.sessions_consumer(store)
    isolated_bars = [
        make_bar_at(hours=0),
        make_bar_at(hours=264),
        make_bar_at(hours=396, microseconds=1),
    ]
    assert collect_rows(
        write_and_consume_file(arrivals, consumer, *isolated_bars), "n_rows"
    ) == [(1,), (1,), (1,)]
    assert collect_rows(
        write_and_consume_file(arrivals, consumer, make_bar_at(hours=132)), "n_rows"
    ) == [(1,), (3,)]


def test_bars_without_listing_or_profile_are_quarantined(spark, land, store, arrivals):
    data = land(
        ticker_list=[("A",), ("FAILED",)],
        instrument_profiles=[
            make_profile("A", {}),
            make_profile("FAILED", "[]"),
            make_profile("OTHER", {}),
        ],
    )
    consumer = panel.panel_consumer(store, Inputs(spark, data), START)
    rows = [make_bar(ticker, "2024-01-02") for ticker in ("A", "FAILED", "OTHER")]
    assert collect_rows(
        write_and_consume_file(arrivals, consumer, *rows), "ticker"
    ) == [("A",)]
    unmatched_rows = collect_rows(store.read(panel.UNMATCHED_TABLE), "ticker", "reason")
    assert unmatched_rows == [("FAILED", "no_usable_profile"), ("OTHER", "unlisted")]


def test_only_newer_valid_file_replaces_macro_series(store, arrivals):
    consumer = macro.macro_consumer(store)
    initial_file = make_macro_file(
        5, US_SERIES, {"2024-01-02": 1, "2024-01-03": 2}, "2024-02-01"
    )
    initial_rows = [(day("2024-01-02"), 1.0, None), (day("2024-01-03"), 2.0, None)]
    assert (
        collect_rows(write_and_consume_file(arrivals, consumer, initial_file))
        == initial_rows
    )

    older_file = make_macro_file(4, US_SERIES, {"2024-01-02": 7}, "2024-02-01")
    invalid_file = make_macro_file(6, UK_SERIES, {"2024-01-32": 7}, "2024-03-01")
    with pytest.raises(StreamingQueryException, match="stopped"):
        write_and_consume_file(
            arrivals, make_failing_consumer(consumer, 1), older_file, invalid_file
        )
    assert collect_rows(store.read(macro.MACRO_TABLE)) == initial_rows

    newer_file = make_macro_file(1, US_SERIES, {"2024-01-03": 3}, "2024-02-02")
    assert collect_rows(write_and_consume_file(arrivals, consumer, newer_file)) == [
        (day("2024-01-03"), 3.0, None)
    ]
    assert collect_rows(store.read(macro.REJECTED_TABLE), "file_id", "reason") == [
        (6, "bad_date")
    ]


def test_asset_is_replaced_in_universe_when_market_cap_drops(
    spark, land, store, arrivals
):
    def make_energy_profile(ticker, market_cap_billions, year):
        return make_profile(
            ticker,
            {"sector": "Energy", "marketCap": market_cap_billions * BILLION},
            f"{year}-01-01",
        )

    data = land(
        price_bars=[make_bar(ticker, "2024-01-02") for ticker in "AB"],
        sector_quotas=[("US", "Energy", 1)],
    )
    consumer = universe.universe_consumer(
        store, Inputs(spark, data), STUDY_PERIOD, Screen(min_days=1)
    )
    assert write_and_consume_file(arrivals, consumer, make_profile("A", "[]")).isEmpty()
    with pytest.raises(StreamingQueryException, match="stopped"):
        write_and_consume_file(
            arrivals,
            make_failing_consumer(consumer, 1),
            make_energy_profile("A", 50, 2020),
            make_energy_profile("B", 30, 2020),
        )
    assert collect_rows(store.read(universe.UNIVERSE_TABLE), "ticker") == [("A",)]
    updated_df = write_and_consume_file(
        arrivals,
        consumer,
        make_energy_profile("A", 20, 2021),
        make_energy_profile("B", 1, 2019),
    )
    assert collect_rows(updated_df, "ticker") == [("B",)]
