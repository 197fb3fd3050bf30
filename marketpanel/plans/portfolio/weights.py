"""Target weights for each month's selection."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from marketpanel.config import TRADING_DAYS_PER_YEAR
from marketpanel.functions.dates import month_start
from marketpanel.operators.rows import repartition_across_cores
from marketpanel.plans.portfolio import solvers

LOOKBACK_MONTHS = 12
# Off-diagonal covariances are multiplied by this to keep the matrix invertible on a short history.
SHRINKAGE = 0.9
# Weights below this are reported as zero.
MIN_TRADABLE_WEIGHT = 1e-6
# Each weight is capped at MAX_WEIGHT or, in a small selection, CAP_HEADROOM times the equal weight.
MAX_WEIGHT = 0.05
CAP_HEADROOM = 1.5
RISK_AVERSION = 10.0

# Maps one month's daily covariance matrix and asset rows to portfolio weights.
WeightingRule = Callable[[np.ndarray, pd.DataFrame], np.ndarray]


def least_variance(covariance: np.ndarray, assets: pd.DataFrame) -> np.ndarray:
    """Return the long-only minimum-variance weights."""
    return solvers.solve_long_only(covariance, np.zeros(len(assets)))


def equal_risk(covariance: np.ndarray, assets: pd.DataFrame) -> np.ndarray:
    """Return the risk parity (equal risk contribution) weights."""
    return solvers.solve_risk_parity(covariance)


def return_against_risk(
    covariance: np.ndarray, assets: pd.DataFrame, risk_aversion: float = RISK_AVERSION
) -> np.ndarray:
    """Return capped long-only mean-variance weights, using `predicted` as the expected return."""
    monthly_cov = covariance * TRADING_DAYS_PER_YEAR / 12
    cap = max(MAX_WEIGHT, CAP_HEADROOM / len(assets))
    return solvers.solve_long_only(
        risk_aversion * monthly_cov, assets["predicted"].to_numpy(), cap
    )


def optimise_weights(
    selection: DataFrame, daily_returns: DataFrame, rule: WeightingRule
) -> DataFrame:
    """Compute each month's weights with `rule`, using the trailing twelve months of daily returns.

    Missing returns are filled with 0, then zero-variance assets are excluded. Months are solved in
    parallel.
    """
    returns_array = collect_list(struct(unix_date("date").alias("day"), "ret")).alias(
        "days"
    )
    returns_by_month = daily_returns.groupBy(
        "ticker", month_start().alias("earned_in")
    ).agg(returns_array)
    month_offset = explode(sequence(lit(0), lit(LOOKBACK_MONTHS - 1)))
    lookback = selection.withColumn("back", month_offset)
    lookback = lookback.withColumn("earned_in", add_months("month", -col("back")))
    history = lookback.join(returns_by_month, ["ticker", "earned_in"])
    history = history.select(*selection.columns, "days.day", "days.ret")

    def solve_month(month_pdf: pd.DataFrame) -> pd.DataFrame:
        assets, covariance = _estimate_risk_model(month_pdf)
        weights = rule(covariance, assets) if len(assets) else np.zeros(0)
        volatility = np.sqrt(TRADING_DAYS_PER_YEAR * weights @ covariance @ weights)
        return assets[["month", "ticker"]].assign(
            weight=weights, portfolio_volatility=volatility
        )

    schema = "month date, ticker string, weight double, portfolio_volatility double"
    return (
        repartition_across_cores(history, "month")
        .groupBy("month")
        .applyInPandas(solve_month, schema)
    )


def _estimate_risk_model(history: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Return a month's nonzero-variance assets, sorted by ticker, and their shrunk covariance."""
    _, first_rows, ticker_codes = np.unique(
        history["ticker"], return_index=True, return_inverse=True
    )
    calendar, day_idx = np.unique(
        np.concatenate(history["day"].to_numpy()), return_inverse=True
    )
    returns = np.zeros((len(first_rows), len(calendar)))
    asset_idx = ticker_codes.repeat(history["day"].map(len))
    returns[asset_idx, day_idx] = np.concatenate(history["ret"].to_numpy())

    has_variance = np.ptp(returns, axis=1) > 0
    deviations = returns[has_variance] - returns[has_variance].mean(
        axis=1, keepdims=True
    )
    sample_cov = deviations @ deviations.T / max(len(calendar) - 1, 1)
    shrunk_cov = np.where(
        np.eye(len(sample_cov), dtype=bool), sample_cov, SHRINKAGE * sample_cov
    )
    return history.iloc[first_rows[has_variance]], shrunk_cov


def zero_small_weights(weights: DataFrame) -> DataFrame:
    """Set weights that are too small to trade to zero."""
    weight = col("weight")
    return weights.withColumn(
        "weight", when(weight < MIN_TRADABLE_WEIGHT, 0.0).otherwise(weight)
    )


def compute_capped_size_weights(selection: DataFrame) -> DataFrame:
    """Weight assets by size, redistributing any excess over the cap to the uncapped assets.

    If exactly the `i` largest assets are capped, the rest share `1 - i * cap` in proportion to
    size. The correct `i` maximises the weight per unit of size, so the maximum rate is used.
    """
    month_window = Window.partitionBy("month")
    largest_first = month_window.orderBy(desc("aum"), "ticker")
    smallest_first = month_window.orderBy("aum", desc("ticker"))
    cap = greatest(lit(MAX_WEIGHT), CAP_HEADROOM / count("*").over(month_window))
    eligible = selection.where(col("aum") > 0).withColumn("cap", cap)
    remaining_weight = 1 - (row_number().over(largest_first) - 1) * col("cap")
    rates = eligible.withColumn(
        "rate", remaining_weight / F.sum(col("aum").cast("double")).over(smallest_first)
    )
    weight = least("cap", F.max("rate").over(month_window) * col("aum"))
    return rates.select("month", "ticker", "aum", weight.alias("weight"))
