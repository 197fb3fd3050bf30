"""Per-ticker risk metrics: volatility, drawdown, tail loss, and market and inflation exposure."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    covar_pop,
    date_sub,
    isnotnull,
    last_day,
    row_number,
    sqrt,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
    year,
)

from marketpanel.config import (
    MACRO_COLUMNS,
    TRADING_DAYS_PER_YEAR,
    UK_PRICES,
    US_INFLATION,
)
from marketpanel.functions.numbers import has_multiple_values
from marketpanel.operators.asof import broadcast_calendar, join_as_of
from marketpanel.operators.series import map_series
from marketpanel.plans.analytics.returns import with_daily_return
from marketpanel.plans.ingest.bars import ticker_window

# The tail is the worst 5% of returns.
TAIL_ONE_IN = 20
# EWMA weight on the previous day's variance, as in the RiskMetrics daily model.
DECAY = 0.94
MIN_BETA_DAYS = 60
MIN_REGRESSION_MONTHS = 24

# Relative tolerance below which variation is treated as floating-point error.
_EPSILON = 1e-12


def risk_summary(closes: DataFrame) -> DataFrame:
    """Compute return, volatility, maximum drawdown and tail loss for tickers with 2+ returns."""
    cumulative_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    drawdown = 1 - col("close") / F.max("close").over(cumulative_window)
    returns = with_daily_return(closes.withColumn("drawdown", drawdown)).where(
        isnotnull("ret")
    )
    tail_size = ceil(count("*").over(Window.partitionBy("ticker")) / TAIL_ONE_IN)
    in_tail = row_number().over(ticker_window("ret")) <= tail_size
    summary = (
        returns.withColumn("tail", when(in_tail, col("ret")))
        .groupBy("ticker")
        .agg(
            count("*").alias("n_returns"),
            (avg("ret") * TRADING_DAYS_PER_YEAR).alias("annual_return"),
            (stddev_samp("ret") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "annual_volatility"
            ),
            F.max("drawdown").alias("max_drawdown"),
            F.max("tail").alias("tail_return"),
            avg("tail").alias("tail_mean"),
        )
    )
    return summary.where(col("n_returns") >= 2)


def weighted_volatility(daily_returns: DataFrame, decay: float = DECAY) -> DataFrame:
    """Compute annualised volatility from an exponentially weighted average of squared returns.

    Each value depends on the previous one, which window functions cannot express, so pandas
    evaluates the recurrence one ticker at a time.
    """

    def compute_ewma_variance(
        epoch_days: np.ndarray, returns: np.ndarray
    ) -> list[pd.Series]:
        return [pd.Series(returns**2).ewm(alpha=1 - decay, adjust=False).mean()]

    variances = map_series(
        daily_returns, "ticker", "ret", compute_ewma_variance, ["variance"]
    )
    volatility = sqrt(TRADING_DAYS_PER_YEAR * col("variance"))
    return variances.select("ticker", "date", volatility.alias("volatility"))


def yearly_betas(daily_returns: DataFrame, benchmark: str) -> DataFrame:
    """Regress returns on benchmark returns over matching date intervals, per ticker and year."""
    is_benchmark = col("ticker") == benchmark
    benchmark_returns = daily_returns.where(is_benchmark).select(
        "date", "prev_date", col("ret").alias("x")
    )
    asset_returns = daily_returns.where(~is_benchmark)
    pairs = asset_returns.join(
        broadcast_calendar(benchmark_returns), ["date", "prev_date"]
    )
    covariance = covar_pop("ret", "x")
    beta = when(has_multiple_values("x"), try_divide(covariance, var_pop("x")))
    correlation = try_divide(covariance, stddev_pop("x") * stddev_pop("ret"))
    regressions = pairs.groupBy("ticker", year("date").alias("year")).agg(
        count("*").alias("n_pairs"),
        beta.alias("beta"),
        (avg("ret") - beta * avg("x")).alias("alpha"),
        when(has_multiple_values("x") & has_multiple_values("ret"), correlation).alias(
            "correlation"
        ),
    )
    return regressions.where(col("n_pairs") >= MIN_BETA_DAYS)


def inflation_betas(monthly_returns: DataFrame, macro: DataFrame) -> DataFrame:
    """Regress each ticker's monthly returns on same-month changes in both macro series."""
    monthly = _with_macro_changes(monthly_returns, macro).dropna(
        subset=["ret", "us", "uk"]
    )
    moments = monthly.groupBy("ticker").agg(
        count("*").alias("n_months"),
        has_multiple_values("ret").alias("ret_varies"),
        *(avg(name).alias(f"mean_{name}") for name in ("ret", "us", "uk")),
        *(var_pop(name).alias(f"var_{name}") for name in ("ret", "us", "uk")),
        covar_pop("us", "uk").alias("us_uk"),
        covar_pop("ret", "us").alias("ret_us"),
        covar_pop("ret", "uk").alias("ret_uk"),
    )

    m = moments.where(col("n_months") >= MIN_REGRESSION_MONTHS)
    determinant = m.var_us * m.var_uk - m.us_uk**2
    not_collinear = determinant > _EPSILON * m.var_us * m.var_uk
    is_full_rank = (
        _has_variance(m.var_us, m.mean_us)
        & _has_variance(m.var_uk, m.mean_uk)
        & not_collinear
    )
    beta_us = when(
        is_full_rank, (m.ret_us * m.var_uk - m.ret_uk * m.us_uk) / determinant
    )
    beta_uk = when(
        is_full_rank, (m.ret_uk * m.var_us - m.ret_us * m.us_uk) / determinant
    )
    r_squared = try_divide(beta_us * m.ret_us + beta_uk * m.ret_uk, m.var_ret)
    return m.select(
        "ticker",
        "n_months",
        (m.mean_ret - beta_us * m.mean_us - beta_uk * m.mean_uk).alias("intercept"),
        beta_us.alias("beta_us"),
        beta_uk.alias("beta_uk"),
        when(m.ret_varies, r_squared).alias("r_squared"),
    )


def _has_variance(variance: Column, mean: Column) -> Column:
    """Check that values vary beyond floating-point error, unlike a steady trend's increments."""
    return sqrt(variance) > _EPSILON * F.abs(mean)


def _with_macro_changes(monthly: DataFrame, macro: DataFrame) -> DataFrame:
    """Add `us` (monthly change in expected US inflation) and `uk` (monthly UK inflation rate)."""
    prev_cols = {column: f"{column}_before" for column in MACRO_COLUMNS}
    month_end_levels = join_as_of(monthly, macro, MACRO_COLUMNS, on=last_day("month"))
    levels = join_as_of(
        month_end_levels,
        macro.withColumnsRenamed(prev_cols),
        list(prev_cols.values()),
        on=date_sub("month", 1),
    )
    us_col = US_INFLATION.column
    uk_col = UK_PRICES.column
    return levels.withColumns(
        {
            "us": col(us_col) - col(prev_cols[us_col]),
            "uk": try_divide(uk_col, prev_cols[uk_col]) - 1,
        }
    )
