"""Asset screening by history length, size and liquidity.

In this module, an asset is a row with `ticker`, `sector`, `aum`, `avg_volume` and `n_days`.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from marketpanel.config import FUND_SECTOR, Period, Screen
from marketpanel.functions.tickers import is_uk, market_group
from marketpanel.plans.universe.sectors import build_clean_load
from marketpanel.sources.inputs import Inputs


def load_assets(inputs: Inputs, period: Period) -> DataFrame:
    """Load the clean panel's assets directly from the inputs, without building the panel."""
    return build_clean_load(inputs, period).panel_tickers()


def aggregate_panel_assets(clean_df: DataFrame) -> DataFrame:
    """Aggregate a clean panel to one asset per ticker and sector, using max `aum` as its size."""
    return clean_df.groupBy("ticker", "sector").agg(
        F.max("aum").alias("aum"),
        avg("volume").alias("avg_volume"),
        count("*").alias("n_days"),
    )


def aggregate_panel_sizes(clean_df: DataFrame) -> DataFrame:
    """Return each distinct (ticker, sector, aum) with the ticker-level mean volume and row count.

    Rows with a null volume count toward `n_days` but are excluded from the mean.
    """
    sizes_df = clean_df.groupBy("ticker", "sector", "aum").agg(
        count("*").alias("n_days"),
        count("volume").alias("n_volumes"),
        F.sum(col("volume").cast("double")).alias("total_volume"),
    )
    n_days, n_volumes, total_volume = (
        F.sum(name).over(Window.partitionBy("ticker")) for name in sizes_df.columns[3:]
    )
    avg_volume = try_divide(total_volume, n_volumes).alias("avg_volume")
    return sizes_df.select(
        "ticker", "sector", "aum", avg_volume, n_days.alias("n_days")
    )


def passes_screen(screen: Screen) -> Column:
    """Return a non-null boolean column indicating whether an asset passes the screen."""
    return passes_thresholds(
        **{name: lit(value) for name, value in asdict(screen).items()}
    )


def passes_thresholds(
    min_days: Column, min_us_size: Column, min_uk_size: Column, min_volume: Column
) -> Column:
    """Return the `passes_screen` predicate for thresholds that vary by row.

    UK-listed assets can pass with a null sector; all others require one.
    """
    meets_size = when(is_uk(), col("aum") >= min_uk_size).otherwise(
        isnotnull("sector") & (col("aum") >= min_us_size)
    )
    tradable = (col("sector") == FUND_SECTOR) | (
        meets_size & (col("avg_volume") >= min_volume)
    )
    return coalesce((col("n_days") >= min_days) & tradable, lit(False))


def filter_eligible_rows(
    df: DataFrame, liquidity_df: DataFrame, screen: Screen
) -> DataFrame:
    """Screen clean panel rows using row-level sector and size, and ticker-level liquidity."""
    return (
        df.join(liquidity_df, "ticker").where(passes_screen(screen)).select(*df.columns)
    )


def count_passing_assets(assets_df: DataFrame, screen: Screen) -> DataFrame:
    """Count total and passing assets per market group."""
    return assets_df.groupBy(market_group().alias("market_group")).agg(
        count("*").alias("n_assets"), count_if(passes_screen(screen)).alias("n_passing")
    )
