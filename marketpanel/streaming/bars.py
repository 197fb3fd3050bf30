"""Consumers of arriving price bars."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    lit,
    max_by,
    min_by,
    unix_micros,
    when,
)

from marketpanel.config import Screen
from marketpanel.functions.dates import to_exchange_date, in_months, month_start
from marketpanel.plans.ingest.bars import get_latest_versions_for_write, normalize_bars
from marketpanel.sources import schemas
from marketpanel.sources.store import Store
from marketpanel.streaming.arrivals import Consumer

DAILY_TABLE = "live_daily_bars"
MONTHLY_TABLE = "live_monthly_bars"
MONTHLY_DAYS_TABLE = "live_monthly_bar_days"
LIQUIDITY_TABLE = "live_liquidity"
SESSIONS_TABLE = "live_trading_spells"

# Five and a half days, so that the longest holiday weekend does not end a spell.
MAX_SESSION_GAP = timedelta(hours=132)


def daily_consumer(store: Store) -> Consumer:
    """Keeps the current version of every bar, rewriting only the months that a batch touches."""

    def on_batch(bars: DataFrame, batch_id: int) -> None:
        _upsert_days(store, DAILY_TABLE, bars)

    return Consumer(store, DAILY_TABLE, schemas.PRICE_BARS, on_batch)


def monthly_consumer(store: Store) -> Consumer:
    """Keeps monthly bars. A revision can withdraw a high or low, so it keeps their days as well."""

    def on_batch(bars: DataFrame, batch_id: int) -> None:
        months = _upsert_days(store, MONTHLY_DAYS_TABLE, bars)
        days = store.read(MONTHLY_DAYS_TABLE).where(in_months("month", months))
        rows = monthly_bars(days).hint("rebalance", "month")
        store.replace_partitions(MONTHLY_TABLE, rows, "month", months)

    return Consumer(store, MONTHLY_TABLE, schemas.PRICE_BARS, on_batch)


def liquidity_consumer(store: Store, since: date, screen: Screen) -> Consumer:
    """Publishes every ticker's history and mean volume after each batch."""

    def aggregate(bars: DataFrame) -> DataFrame:
        counted = bars.withColumn("date", to_exchange_date()).where(
            col("date") >= since
        )
        n_days, avg_volume = count("*"), avg("volume")
        return counted.groupBy("ticker").agg(
            n_days.alias("n_days"),
            avg_volume.alias("avg_volume"),
            F.max("date").alias("last_date"),
            (n_days >= screen.min_days).alias("long_enough"),
            coalesce(avg_volume >= screen.min_volume, lit(False)).alias("liquid"),
        )

    def on_batch(figures: DataFrame, batch_id: int) -> None:
        store.replace(LIQUIDITY_TABLE, figures)

    return Consumer(store, LIQUIDITY_TABLE, schemas.PRICE_BARS, on_batch, aggregate)


def sessions_consumer(store: Store, max_pause: timedelta = MAX_SESSION_GAP) -> Consumer:
    """Keeps each ticker's unbroken spells of trading, joining two when a late bar links them."""
    pause = max_pause // timedelta(microseconds=1)

    def combine(stored: DataFrame, pieces: DataFrame) -> DataFrame:
        return _merge_sessions(stored.unionByName(pieces), pause)

    def on_batch(bars: DataFrame, batch_id: int) -> None:
        # Bars in one slot as long as the pause always share a spell, so they are reduced first.
        slot = floor(unix_micros("ts") / pause).alias("slot")
        pieces = bars.groupBy("ticker", slot).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("n_rows"),
        )
        store.merge(SESSIONS_TABLE, pieces.drop("slot"), combine, change_id=batch_id)

    return Consumer(store, SESSIONS_TABLE, schemas.PRICE_BARS, on_batch)


def monthly_bars(days: DataFrame) -> DataFrame:
    """First, highest, lowest and last close, and mean volume, of each ticker's priced days."""
    priced = days.where(isnotnull("close"))
    return priced.groupBy("ticker", "month").agg(
        count("*").alias("n_days"),
        min_by("close", "date").alias("first_close"),
        F.max("close").alias("high_close"),
        F.min("close").alias("low_close"),
        max_by("close", "date").alias("last_close"),
        avg("volume").alias("avg_volume"),
    )


def _upsert_days(store: Store, table: str, bars: DataFrame) -> list[date]:
    def combine(stored: DataFrame, versions: DataFrame) -> DataFrame:
        return get_latest_versions_for_write(stored.unionByName(versions))

    versions = normalize_bars(bars).withColumn("month", month_start())
    return store.merge_partitions(table, versions, combine, "month", laid_out=True)


def _merge_sessions(pieces: DataFrame, pause: int) -> DataFrame:
    """Join each ticker's stretches that overlap or lie within `pause` microseconds."""
    in_order = Window.partitionBy("ticker").orderBy("first_ts")
    reached = F.max("last_ts").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    continues = unix_micros("first_ts") - unix_micros(reached) <= pause
    starts = pieces.withColumn("starts", when(continues, 0).otherwise(1))
    spells = starts.withColumn("spell", F.sum("starts").over(in_order)).groupBy(
        "ticker", "spell"
    )
    return spells.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_rows").alias("n_rows"),
    ).drop("spell")
