"""Build the monthly universe in USD and attribute its excess return over the market."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, isnotnull, last_day, when, zeroifnull

from marketpanel.config import Screen
from marketpanel.functions.tickers import market
from marketpanel.plans.ingest.rates import with_dollar_rate
from marketpanel.plans.portfolio.weights import compute_capped_size_weights
from marketpanel.plans.universe.screening import passes_screen
from marketpanel.plans.universe.selection import Quotas, asset_order
from marketpanel.sources.scratch import materialize

# Returns and effects within this tolerance are rounding error and are reported as 0.
ZERO_TOLERANCE = 1e-12


def convert_to_dollars(candidates: DataFrame, gbp_quotes: DataFrame) -> DataFrame:
    """Add the month-end USD `rate` and convert `aum`, dropping candidates with no rate yet."""
    with_rates = with_dollar_rate(candidates, gbp_quotes, last_day("month"), "rate")
    return with_rates.where(isnotnull("rate")).withColumn(
        "aum", col("aum") * col("rate")
    )


def select_and_weight(
    candidates: DataFrame, quotas: Quotas, screen: Screen
) -> DataFrame:
    """Select each month's assets and add a capped size `weight` (0 unless the size is positive)."""
    selected = materialize(
        quotas.cut(candidates.where(passes_screen(screen)), asset_order(), ["month"])
    )
    weights = compute_capped_size_weights(selected).drop("aum")
    return materialize(
        selected.join(weights, ["month", "ticker"], "left").fillna(0.0, "weight")
    )


def compute_attribution(
    candidates: DataFrame,
    selection: DataFrame,
    monthly_returns: DataFrame,
    gbp_quotes: DataFrame,
) -> DataFrame:
    """Compute Brinson-Fachler attribution by holding month, market and sector.

    The benchmark is all candidates, weighted by size. `allocation` is the effect of overweighting
    or underweighting a group, and `selection` is the effect of the assets chosen within it. Missing
    local-currency returns are treated as 0 before the FX return is applied.
    """
    holdings = selection.where(col("weight") > 0).select("month", "ticker", "weight")
    assets = candidates.where(col("aum") > 0).join(
        holdings, ["month", "ticker"], "left"
    )
    assets = assets.withColumn("month", add_months("month", 1))
    assets = assets.join(
        monthly_returns.select("month", "ticker", "ret"), ["month", "ticker"], "left"
    )
    assets = with_dollar_rate(assets, gbp_quotes, last_day("month"), "later_rate")

    usd_return = (1 + zeroifnull("ret")) * (col("later_rate") / col("rate")) - 1
    groups = assets.groupBy("month", market().alias("market"), "sector").agg(
        zeroifnull(F.sum("weight")).alias("weight"),
        F.sum("aum").alias("size"),
        (F.sum(col("weight") * usd_return) / F.sum("weight")).alias("ret"),
        (F.sum(col("aum") * usd_return) / F.sum("aum")).alias("base_ret"),
    )
    month_window = Window.partitionBy("month")
    weight = col("weight")
    size = col("size")
    base_ret = col("base_ret")
    groups = groups.withColumns(
        {
            "invested": F.sum(weight).over(month_window) > 0,
            "base_weight": size / F.sum(size).over(month_window),
            "market_ret": F.sum(size * base_ret).over(month_window)
            / F.sum(size).over(month_window),
        }
    )
    metrics = {
        "ret": col("ret"),
        "base_ret": base_ret,
        "allocation": (weight - col("base_weight")) * (base_ret - col("market_ret")),
        "selection": zeroifnull(weight * (col("ret") - base_ret)),
    }
    metric_cols = (
        _zero_if_negligible(metric).alias(name) for name, metric in metrics.items()
    )
    invested = groups.where("invested")
    return invested.select(
        "month", "market", "sector", "weight", "base_weight", *metric_cols
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
