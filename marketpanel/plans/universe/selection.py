"""Size ranking within each sector and quota-based selection."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, desc_nulls_last, row_number

from marketpanel.config import Period, Screen
from marketpanel.functions.tickers import is_uk, market, market_group
from marketpanel.operators.joins import broadcast_if_small, shuffle_if_large
from marketpanel.operators.ordered import OrderedGroups
from marketpanel.operators.rows import top_per_key
from marketpanel.plans.panel.load import Load, finalize_panel
from marketpanel.plans.universe.screening import (
    filter_eligible_rows,
    aggregate_panel_sizes,
    passes_screen,
)
from marketpanel.plans.universe.sectors import build_clean_load
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.scratch import materialize

ASSET_COLUMNS = (
    "ticker",
    "market_group",
    "sector",
    "aum",
    "avg_volume",
    "n_days",
    "sector_rank",
)


def asset_order() -> list[Column]:
    """Return the asset sort order: `aum` descending with nulls last, then ticker ascending."""
    return [desc_nulls_last("aum"), asc("ticker")]


def row_order() -> list[Column]:
    """Return `asset_order` extended with sort keys for each ticker's daily rows."""
    return [*asset_order(), *map(asc_nulls_last, ("date", "adj_close", "volume"))]


class Quotas:
    """Selection limits per market and sector."""

    def __init__(self, table: DataFrame):
        self.table = table
        self.largest = table.agg(F.max("quota")).first()[0] or 0

    def cut(
        self,
        eligible_df: DataFrame,
        order_by: Sequence[Column],
        per: Sequence[str] = (),
    ) -> DataFrame:
        """Keep the rows whose `sector_rank` is within quota, separately for each `per` group.

        UK and non-UK listings are ranked separately, so each gets the full fund quota. Sectors
        without a quota are dropped, and unused quota is not reallocated. Each task emits at most
        `largest` rows per ranking group, regardless of the group's size.
        """
        partition_keys = [*per, "sector", is_uk()]
        top_df = top_per_key(
            eligible_df, partition_keys, order_by, self.largest, "sector_rank"
        )
        joined_df = top_df.withColumn("market", market()).join(
            self.table, ["market", "sector"]
        )
        return joined_df.where(col("sector_rank") <= col("quota")).drop("quota")


def select_assets(assets_df: DataFrame, quotas: Quotas, screen: Screen) -> DataFrame:
    """Select the largest eligible assets per market and sector, up to the quota."""
    selected_df = quotas.cut(assets_df.where(passes_screen(screen)), asset_order())
    return selected_df.withColumn("market_group", market_group()).select(*ASSET_COLUMNS)


def build_selected_load(
    inputs: Inputs, period: Period, screen: Screen, quotas: Quotas | None = None
) -> Load:
    """Build the clean `Load` filtered to the selected assets, which become its `instruments`."""
    load = build_clean_load(inputs, period)
    load = replace(load, known_months=materialize(load.months()))
    eligible_df = load.panel_tickers().where(passes_screen(screen))
    selected_df = (quotas or Quotas(inputs.sector_quotas())).cut(
        eligible_df, asset_order()
    )
    instruments_df = materialize(selected_df.select(*load.instruments.columns))
    tickers_df = broadcast_if_small(instruments_df.select("ticker"))
    prices_df, months_df = (
        df.join(tickers_df, "ticker", "semi") for df in (load.prices, load.months())
    )
    return Load(prices_df, instruments_df, load.macro, months_df)


def select_rows(clean_df: DataFrame, quotas: Quotas, screen: Screen) -> DataFrame:
    """Apply the quotas to daily rows, so a sector's largest ticker can fill its entire quota.

    A row can only be within quota if its (ticker, size) pair is, so those pairs are filtered first
    and only the rows of the few remaining tickers are sorted.
    """
    candidates_df = quotas.cut(
        aggregate_panel_sizes(clean_df).where(passes_screen(screen)), asset_order()
    )
    candidates_df = candidates_df.select("ticker", "avg_volume", "n_days").distinct()
    candidates_df = broadcast_if_small(materialize(candidates_df))
    selected_df = quotas.cut(
        filter_eligible_rows(clean_df, candidates_df, screen), row_order()
    )
    return selected_df.select(*clean_df.columns, "sector_rank")


def rank_rows(load: Load) -> DataFrame:
    """Build the panel with a `sector_rank` per row. Assumes all tickers pass the macro filter.

    Rows for a ticker and month are contiguous in `row_order`, so only whole months are ranked
    across tasks. Rows are then ranked within their month, where the fill step has already
    co-located them.
    """
    keys = ["ticker", "month"]
    row_counts_df = shuffle_if_large(load.months().select(*keys, "n_rows"))
    months_df = load.plan().join(row_counts_df, keys).withColumn("is_uk", is_uk())
    groups = OrderedGroups.of(months_df, ["sector", "is_uk"], [*asset_order(), "month"])
    plan_df = materialize(groups.with_total_before("n_ahead", col("n_rows")).rows)
    df = finalize_panel(load.filled(plan_df), "month", "n_ahead")
    rank_in_month = row_number().over(Window.partitionBy(*keys).orderBy(*row_order()))
    return df.withColumn("sector_rank", col("n_ahead") + rank_in_month).drop(
        "month", "n_ahead"
    )


def filter_selected(df: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Filter rows to the tickers in a stored selection, which the quotas normally keep small."""
    return df.join(
        broadcast_if_small(selection_df.select("ticker")), "ticker", "left_semi"
    )
