"""Diagnostics and sensitivity analysis for universe selection."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from marketpanel.config import Screen
from marketpanel.functions.tickers import MARKET_GROUPS, is_uk, market
from marketpanel.operators.ordered import with_row_number
from marketpanel.operators.rows import literal_rows, top_per_key
from marketpanel.plans.universe.screening import passes_screen, passes_thresholds
from marketpanel.plans.universe.selection import Quotas, asset_order
from marketpanel.sources.scratch import materialize

HISTORY_CHOICES = (1260, 1800, 2300, 2500)
SIZE_PERCENTAGES = (50, 100, 200)
VOLUME_CHOICES = (100_000, 250_000, 1_000_000)


def evaluate_assets(assets: DataFrame, quotas: Quotas, screen: Screen) -> DataFrame:
    """Add each asset's `market` and `quota`, and the `passes` and `selected` flags."""
    assets = materialize(
        assets.withColumns({"market": market(), "passes": passes_screen(screen)})
    )
    selected = quotas.cut(assets.where("passes"), asset_order())
    return (
        assets.join(quotas.table, ["market", "sector"], "left")
        .join(selected.select("ticker", lit(True).alias("selected")), "ticker", "left")
        .fillna(False, "selected")
    )


def explain_selection(
    assets: DataFrame, quotas: DataFrame, screen: Screen
) -> DataFrame:
    """Return each asset's first failed rule or, if it is eligible, its sector rank and outcome."""
    is_stock = col("market") != "ETF"
    min_size = when(is_uk(), screen.min_uk_size).otherwise(screen.min_us_size)
    exclusion_reason = (
        when(col("n_days") < screen.min_days, "short_history")
        .when((col("market") == "US") & isnull("sector"), "no_sector")
        .when(is_stock & (isnull("aum") | (col("aum") < min_size)), "too_small")
        .when(
            is_stock & (isnull("avg_volume") | (col("avg_volume") < screen.min_volume)),
            "illiquid",
        )
        .when(isnull("quota"), "no_quota")
    )
    with_quotas = assets.withColumn("market", market()).join(
        quotas, ["market", "sector"], "left"
    )
    evaluated = materialize(
        with_quotas.select(
            "ticker",
            "market",
            "sector",
            "aum",
            "quota",
            exclusion_reason.alias("reason"),
        )
    )

    eligible = evaluated.where(isnull("reason")).withColumn("is_uk", is_uk())
    ranked = with_row_number(
        eligible, "sector_rank", ["sector", "is_uk"], asset_order()
    )
    outcome = when(col("sector_rank") <= col("quota"), "selected").otherwise(
        "over_quota"
    )
    return (
        ranked.withColumn("reason", outcome)
        .unionByName(evaluated.where(isnotnull("reason")), allowMissingColumns=True)
        .select("ticker", "market", "sector", "reason", col("sector_rank").cast("int"))
    )


def summarize_quota_usage(evaluated: DataFrame, quotas: Quotas) -> DataFrame:
    """Report quota usage and the smallest selected and largest rejected AUM by market and sector."""
    # Union in the quota rows with null tickers so sectors with no eligible assets are reported too.
    combined = evaluated.where("passes").unionByName(
        quotas.table, allowMissingColumns=True
    )
    quota = zeroifnull(F.max("quota"))
    n_selected = count_if("selected")
    return combined.groupBy("market", "sector").agg(
        quota.alias("quota"),
        count("ticker").alias("n_eligible"),
        n_selected.alias("n_selected"),
        greatest(quota - n_selected, lit(0)).alias("n_unused"),
        F.min(when(col("selected"), col("aum"))).alias("cutoff_aum"),
        F.max(when(~col("selected"), col("aum"))).alias("best_rejected_aum"),
    )


def reallocate_unused_quota(evaluated: DataFrame, quotas: Quotas) -> DataFrame:
    """Return the selection plus each stock market's largest over-quota assets, up to its unused quota."""
    selected = evaluated.where("selected")
    quota_deltas = quotas.table.select("market", "quota").union(
        selected.select("market", lit(-1))
    )
    unused_quota = (
        quota_deltas.where(col("market").isin("US", "UK"))
        .groupBy("market")
        .sum("quota")
    )

    over_quota = evaluated.where(col("passes") & ~col("selected") & isnotnull("quota"))
    selection = selected.withColumn("route", lit("quota"))
    for market_name, n_unused in unused_quota.collect():
        candidates = over_quota.where(col("market") == market_name)
        additions = top_per_key(
            candidates, ["market"], asset_order(), n_unused, "place"
        ).drop("place")
        selection = selection.unionByName(additions.withColumn("route", lit("spare")))
    return selection.select("ticker", "market", "sector", "aum", "route")


def compute_sensitivity(
    evaluated: DataFrame,
    quotas: Quotas,
    screen: Screen,
    history_thresholds: Sequence[int] = HISTORY_CHOICES,
    size_percentages: Sequence[int] = SIZE_PERCENTAGES,
    volume_thresholds: Sequence[int] = VOLUME_CHOICES,
) -> DataFrame:
    """Count passing and selected assets per market for every combination of thresholds."""
    scenario_cols = ["min_days", "size_pct", "min_volume"]
    scenarios = evaluated.select(
        "ticker", "market", "sector", "aum", "avg_volume", "n_days", "selected"
    )
    for column, choices in zip(
        scenario_cols, (history_thresholds, size_percentages, volume_thresholds)
    ):
        scenarios = scenarios.withColumn(column, explode(lit(list(choices))))
    size_factor = col("size_pct").cast("decimal(9,0)") / 100
    passing = scenarios.where(
        passes_thresholds(
            min_days=col("min_days"),
            min_us_size=size_factor * screen.min_us_size,
            min_uk_size=size_factor * screen.min_uk_size,
            min_volume=col("min_volume"),
        )
    )

    keys = [*scenario_cols, "market"]
    passing_counts = passing.groupBy(*keys).agg(count("*").alias("n_passing"))
    selected_counts = (
        quotas.cut(passing, asset_order(), per=scenario_cols)
        .groupBy(*keys)
        .agg(count("*").alias("n_selected"), count_if("selected").alias("n_kept"))
    )
    grid = literal_rows(
        evaluated.sparkSession,
        product(history_thresholds, size_percentages, volume_thresholds, MARKET_GROUPS),
        "min_days int, size_pct int, min_volume bigint, market string",
    )
    return (
        grid.join(passing_counts, keys, "left")
        .join(selected_counts, keys, "left")
        .fillna(0)
    )
