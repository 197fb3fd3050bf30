"""Month-end signals and recent liquidity."""

import math

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    last_day,
    lit,
    stddev_samp,
    try_divide,
)

from marketpanel.config import MACRO_COLUMNS, TRADING_DAYS_PER_YEAR
from marketpanel.operators.asof import join_as_of
from marketpanel.operators.ordered import with_descending_rank
from marketpanel.operators.series import map_series
from marketpanel.plans.analytics import returns
from marketpanel.sources.scratch import materialize

SIGNALS = ("ret", "momentum", "volatility", "traded_value", *MACRO_COLUMNS)
LIQUIDITY_DAYS = 90


def month_end_signals(priced: DataFrame, macro: DataFrame) -> DataFrame:
    """Each ticker's signals per month, none of which uses a bar from a later month.

    Momentum is the return from twelve months ago to one month ago.
    """
    months = returns.compute_monthly_returns(
        returns.with_daily_return(priced),
        (stddev_samp("ret") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility"),
        avg(col("close") * col("volume")).alias("traded_value"),
    )
    momentum = (
        returns.value_at_month_offset("close", -1)
        / returns.value_at_month_offset("close", -12)
        - 1
    )
    signals = months.withColumn("momentum", momentum)
    dated = join_as_of(signals, macro, MACRO_COLUMNS, on=last_day("month"))
    return dated.select("ticker", "month", "last_date", *SIGNALS)


def with_momentum_rank(signals: DataFrame) -> DataFrame:
    """Add each ticker's rank by momentum among all tickers of the month, 1 being the strongest."""
    ranked = with_descending_rank(
        materialize(signals), "momentum_rank", ["month"], "momentum"
    )
    return ranked.withColumn("momentum_rank", col("momentum_rank").cast("int"))


def recent_liquidity(
    current: DataFrame, min_volume: int, days: int = LIQUIDITY_DAYS
) -> DataFrame:
    """For every bar, the mean and median volume of its ticker's last `days` calendar days."""

    # A sliding window frame would rebuild its median for every row, at several times the cost.
    def slide(day_numbers: np.ndarray, volumes: np.ndarray) -> list[ArrayLike]:
        # Totals are added up afresh, so one absurd volume leaves no rounding error behind it.
        offsets = day_numbers - day_numbers[0]
        totals = np.convolve(
            np.bincount(offsets, np.nan_to_num(volumes)), np.ones(days)
        )
        recent = pd.Series(volumes, day_numbers.astype("datetime64[D]")).rolling(
            f"{days}D"
        )
        return [recent.count(), totals[offsets], recent.median()]

    windows = map_series(
        current, "ticker", "volume", slide, ["count", "total", "median_volume"]
    )
    mean = try_divide("total", "count")
    return windows.select(
        "ticker",
        "date",
        col("count").cast("bigint").alias("n_volumes"),
        mean.alias("avg_volume"),
        "median_volume",
        coalesce(mean >= min_volume, lit(False)).alias("liquid"),
    )
