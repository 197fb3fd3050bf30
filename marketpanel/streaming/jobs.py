"""Streaming jobs that incrementally update a table and return it.

Each job processes the new Parquet files in the `arrivals` directory and then stops, so it can be
scheduled as often as needed. Without `arrivals`, it backfills from the source table in `data`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketpanel.config import STANDARD_SCREEN, STUDY_PERIOD, Period, Screen
from marketpanel.plans.ingest.bars import DAILY_COLUMNS
from marketpanel.sources.inputs import Data, Inputs
from marketpanel.sources.store import Store
from marketpanel.streaming import bars, macro, panel, universe


def stream_daily_bars(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Upsert new, late and revised bars into the daily bars table."""
    store = store or Store.scratch(spark)
    bars.daily_consumer(store).run(arrivals, Inputs(spark, data).price_bars)
    return store.read(bars.DAILY_TABLE).select(*DAILY_COLUMNS)


def stream_monthly_bars(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Maintain monthly bars, recomputing past months when late or revised bars arrive."""
    store = store or Store.scratch(spark)
    bars.monthly_consumer(store).run(arrivals, Inputs(spark, data).price_bars)
    return store.read(bars.MONTHLY_TABLE)


def stream_ticker_liquidity(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    arrivals: str | None = None,
    since: date = STUDY_PERIOD.start,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Maintain each ticker's history length and mean volume, and whether they pass the screen."""
    store = store or Store.scratch(spark)
    bars.liquidity_consumer(store, since, screen).run(
        arrivals, Inputs(spark, data).price_bars
    )
    return store.read(bars.LIQUIDITY_TABLE)


def stream_trading_spells(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Track each ticker's continuous trading periods to identify listings, halts and delistings."""
    store = store or Store.scratch(spark)
    bars.sessions_consumer(store).run(arrivals, Inputs(spark, data).price_bars)
    return store.read(bars.SESSIONS_TABLE)


def stream_panel(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    arrivals: str | None = None,
    since: date = STUDY_PERIOD.start,
) -> DataFrame:
    """Enrich incoming bars with profile, sector and macro values, and append them exactly once."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    panel.panel_consumer(store, inputs, since).run(arrivals, inputs.price_bars)
    return store.read(panel.ENRICHED_TABLE).drop("batch")


def stream_macro_table(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    arrivals: str | None = None,
) -> DataFrame:
    """Update the macro table. Failed or stale downloads never overwrite valid data."""
    store = store or Store.scratch(spark)
    macro.macro_consumer(store).run(arrivals, Inputs(spark, data).macro_files)
    return store.read(macro.MACRO_TABLE)


def stream_universe(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    arrivals: str | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Update the selected universe as new profiles change asset sizes and sectors."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    consumer = universe.universe_consumer(store, inputs, period, screen)
    consumer.run(arrivals, inputs.instrument_profiles)
    return store.read(universe.UNIVERSE_TABLE)
