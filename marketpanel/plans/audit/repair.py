"""Build one repaired price history per instrument across ticker changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    unix_date,
    when,
)

from marketpanel.operators.joins import look_up, shuffle_if_large
from marketpanel.plans.ingest.rates import PENCE_PER_POUND
from marketpanel.sources.scratch import materialize

# A spike ratio within this factor of 100 or 1/100 is treated as a pounds/pence unit error.
UNIT_TOLERANCE = 2


def build_repair_log(spikes: DataFrame) -> DataFrame:
    """Return each spike's `repair` action and corrected `close`, which is null if dropped."""
    ratio, close = col("ratio"), col("close")
    min_ratio = PENCE_PER_POUND / UNIT_TOLERANCE
    max_ratio = PENCE_PER_POUND * UNIT_TOLERANCE
    too_high = ratio.between(min_ratio, max_ratio)
    too_low = ratio.between(1 / max_ratio, 1 / min_ratio)
    repaired_close = when(too_high, close / PENCE_PER_POUND).when(
        too_low, close * PENCE_PER_POUND
    )
    action = when(too_high, "divided").when(too_low, "multiplied").otherwise("dropped")
    close_cols = close.alias("original_close"), repaired_close.alias("close")
    return spikes.select("ticker", "date", *close_cols, action.alias("repair"))


def instruments(daily_bars: DataFrame, alias_groups: DataFrame) -> DataFrame:
    """Return each ticker's `last_date` and `instrument` (its most recently quoted alias)."""
    last_dates = daily_bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    members = alias_groups.select("ticker", "group_ticker").join(last_dates, "ticker")
    latest_ticker = F.min(struct(-unix_date("last_date"), "ticker"))["ticker"]
    canonical_tickers = members.groupBy("group_ticker").agg(
        latest_ticker.alias("instrument")
    )
    return look_up(members, canonical_tickers, ["group_ticker"]).select(
        "ticker", "instrument", "last_date"
    )


def build_repaired_history(
    daily_bars: DataFrame, ticker_instruments: DataFrame, repair_log: DataFrame
) -> DataFrame:
    """Return one repaired bar per instrument and date, preferring the most recently quoted symbol.

    A single join attaches both the instrument and the repairs (at most one per day) to a ticker's
    bars. Only instruments with multiple symbols can have duplicates, so only they are deduplicated.
    """
    entry = struct("date", struct("close", "repair"))
    repairs_by_date = map_from_entries(collect_list(entry)).alias("changes")
    ticker_repairs = (
        repair_log.dropna(subset="date").groupBy("ticker").agg(repairs_by_date)
    )
    rename_flags = ticker_instruments.groupBy("instrument").agg(
        (count("*") > 1).alias("renamed")
    )
    tickers = materialize(
        look_up(ticker_instruments, rename_flags, ["instrument"]).join(
            ticker_repairs, "ticker", "left"
        )
    )

    single_symbol_bars = _apply_repairs(daily_bars, tickers.where("NOT renamed"))
    multi_symbol_bars = _apply_repairs(daily_bars, tickers.where("renamed"))
    deduplicated = multi_symbol_bars.groupBy("instrument", "date").agg(
        F.min("bar").alias("bar")
    )
    return (
        single_symbol_bars.unionByName(deduplicated)
        .select("instrument", "date", "bar.*")
        .drop("staleness")
    )


def _apply_repairs(daily_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Repair the given tickers' bars, excluding dropped spikes and null closes.

    Each `bar` is a struct that sorts the most recently quoted symbol first.
    """
    repair_entry = try_element_at("changes", col("date"))
    bars = daily_bars.where(isnotnull("close")).join(
        shuffle_if_large(tickers), "ticker"
    )
    bars = bars.withColumn("repair", coalesce(repair_entry["repair"], lit("none")))
    bar = struct(
        (-unix_date("last_date")).alias("staleness"),
        col("ticker").alias("source_ticker"),
        coalesce(repair_entry["close"], "close").alias("close"),
        "volume",
        "repair",
    )
    return bars.where(col("repair") != "dropped").select(
        "instrument", "date", bar.alias("bar")
    )
