"""Deduplicate daily bars to their latest version.

Raw rows are unbounded per ticker, since a symbol can be fetched any number of times. The
deduplicated output has one row per ticker and trading day, so the size of a per-ticker window is
bounded by the number of trading days.

Jobs that aggregate or write by month should deduplicate with `by_month`. This co-locates each
ticker's rows for a month, which compresses far better and avoids a second shuffle downstream.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    timestamp_micros,
    unix_date,
    unix_micros,
    zeroifnull,
)

from marketpanel.functions.dates import (
    SECONDS_PER_DAY,
    to_exchange_date,
    month_start,
    to_utc_date,
)
from marketpanel.functions.numbers import valid_price, valid_volume
from marketpanel.operators.rows import repartition_for_sort, latest_per_key

DAILY_COLUMNS = ("ticker", "date", "close", "volume", "fetched_at")

_VERSION_ORDER = ("fetched_at", "ts")


def ticker_window(order_col: str = "date") -> WindowSpec:
    """Return a window partitioned by ticker and ordered by the given date or month column."""
    return Window.partitionBy("ticker").orderBy(order_col)


def normalize_bars(bars: DataFrame) -> DataFrame:
    """Derive each raw bar's exchange date and set invalid prices and volumes to null."""
    return bars.select(
        "ticker",
        to_exchange_date().alias("date"),
        valid_price(col("close")).alias("close"),
        valid_volume(col("volume")).alias("volume"),
        "fetched_at",
        "ts",
    )


def repartition_by_ticker_month(bars: DataFrame) -> DataFrame:
    """Add `utc_month`, derived from `ts`, and repartition raw bars by ticker and that month."""
    return repartition_for_sort(
        bars.withColumn("utc_month", month_start(to_utc_date("ts"))),
        "ticker",
        "utc_month",
    )


def get_latest_versions(versions: DataFrame, by_month: bool = False) -> DataFrame:
    """Return the latest version per ticker and date by `fetched_at`, breaking ties by `ts`."""
    if not by_month:
        return latest_per_key(versions, ["ticker", "date"], _VERSION_ORDER)
    return _deduplicate_by_month(versions, "ticker", "month").drop("month")


def get_latest_versions_for_write(versions: DataFrame) -> DataFrame:
    """Like `get_latest_versions`, but add `month` and repartition for a month-partitioned write."""
    return _deduplicate_by_month(versions, "month", "ticker", "date", in_order=True)


def get_current_bars(bars: DataFrame, by_month: bool = False) -> DataFrame:
    """Return the latest bar per ticker and exchange date, even if close and volume are null."""
    return get_latest_versions(normalize_bars(bars), by_month).select(*DAILY_COLUMNS)


def get_priced_bars(bars: DataFrame, by_month: bool = False) -> DataFrame:
    """Return the current bars with a non-null close."""
    return (
        get_current_bars(bars, by_month)
        .where(col("close").isNotNull())
        .drop("fetched_at")
    )


def get_current_closes(bars: DataFrame, by_month: bool = False) -> DataFrame:
    """Like `get_priced_bars`, but prune `volume` so it is neither read nor shuffled."""
    latest = get_latest_versions(normalize_bars(bars).drop("volume"), by_month)
    return latest.where(col("close").isNotNull()).select("ticker", "date", "close")


def _deduplicate_by_month(
    versions: DataFrame, *keys: str, in_order: bool = False
) -> DataFrame:
    # Shuffle timestamps as offsets from midnight, which repeat across rows and so compress well.
    midnight_micros = zeroifnull(unix_date("date")) * (SECONDS_PER_DAY * 1_000_000)
    with_offsets = versions.withColumns(
        {"ts": unix_micros("ts") - midnight_micros, "month": month_start()}
    )
    partitioned = repartition_for_sort(with_offsets, *keys, in_order=in_order)
    latest = latest_per_key(
        partitioned, list(dict.fromkeys([*keys, "date"])), _VERSION_ORDER
    )
    return latest.withColumn("ts", timestamp_micros(latest.ts + midnight_micros))
