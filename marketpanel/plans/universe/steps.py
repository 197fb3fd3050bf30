"""Jobs that return each intermediate step of the daily row selection without storing it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketpanel.config import STANDARD_SCREEN, STUDY_PERIOD, Period
from marketpanel.functions import tickers
from marketpanel.plans.panel.load import Load
from marketpanel.plans.universe.screening import load_assets, passes_screen
from marketpanel.plans.universe.sectors import build_clean_load
from marketpanel.plans.universe.selection import (
    Quotas,
    rank_rows,
    row_order,
    build_selected_load,
)
from marketpanel.sources.inputs import Data, Inputs
from marketpanel.sources.schemas import PANEL_COLUMNS
from marketpanel.sources.scratch import materialize

_LIQUIDITY = ("ticker", "avg_volume", "n_days")


def sector_override(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build the panel with the override rules applied."""
    return build_clean_load(Inputs(spark, data), period).panel()


def market_group(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Label every loaded asset as a fund, a UK stock or a US stock."""
    assets_df = load_assets(Inputs(spark, data), period)
    return assets_df.select(
        "ticker", "sector", tickers.market_group().alias("market_group")
    )


def ticker_liquidity(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the mean volume and row count for each loaded ticker."""
    return Load.read(Inputs(spark, data), period).panel_tickers().select(*_LIQUIDITY)


def liquidity_join(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Join each ticker's mean volume and row count to the clean panel."""
    load = build_clean_load(Inputs(spark, data), period)
    liquidity_df = materialize(load.panel_tickers().select(*_LIQUIDITY))
    return (
        load.panel()
        .join(liquidity_df, "ticker")
        .select(*PANEL_COLUMNS, "avg_volume", "n_days")
    )


def quality_screen(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Keep the clean rows that pass the standard screen.

    A ticker's rows all pass or fail together, so tickers are screened before the panel is built.
    """
    return _build_screened_load(Inputs(spark, data), period).panel()


def sector_rank(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Rank all eligible rows by size within their sector and listing, before applying quotas."""
    return rank_rows(_build_screened_load(Inputs(spark, data), period))


def quota_us(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Select daily rows using only the US quotas."""
    return _rows_within_quota(Inputs(spark, data), period, "US")


def quota_uk(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Select daily rows using only the UK quotas."""
    return _rows_within_quota(Inputs(spark, data), period, "UK")


def quota_etf(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Select daily rows using only the fund quota."""
    return _rows_within_quota(Inputs(spark, data), period, "ETF")


def universe_union(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Select daily rows using the quotas for all three markets."""
    return _rows_within_quota(Inputs(spark, data), period, *tickers.MARKET_GROUPS)


def _build_screened_load(inputs: Inputs, period: Period) -> Load:
    load = build_clean_load(inputs, period)
    load = replace(load, known_months=materialize(load.months()))
    eligible_df = load.panel_tickers().where(passes_screen(STANDARD_SCREEN))
    return replace(load, instruments=eligible_df.select(*load.instruments.columns))


def _rows_within_quota(inputs: Inputs, period: Period, *markets: str) -> DataFrame:
    """Return the daily rows within quota for the given markets.

    A row can only be within quota if its ticker is, so the panel is built for those tickers only.
    """
    quotas = Quotas(inputs.sector_quotas().where(col("market").isin(*markets)))
    candidates_df = build_selected_load(inputs, period, STANDARD_SCREEN, quotas).panel()
    return quotas.cut(candidates_df, row_order()).select(*PANEL_COLUMNS, "sector_rank")
