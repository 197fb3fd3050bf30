"""Point-in-time universe selection, using only the data available at each month end."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    isnotnull,
    isnull,
    last,
    struct,
    try_divide,
    when,
)

from marketpanel.config import Period, Screen
from marketpanel.functions.dates import in_months, month_start, to_utc_date
from marketpanel.operators.rows import latest_per_key, repartition_across_cores
from marketpanel.plans.ingest.bars import get_latest_versions, normalize_bars
from marketpanel.plans.ingest.profiles import parse_snapshots
from marketpanel.plans.panel.load import bars_in_period
from marketpanel.plans.universe.screening import passes_screen
from marketpanel.plans.universe.sectors import override_sectors
from marketpanel.plans.universe.selection import Quotas, asset_order
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.store import Store

MONTHLY_COLUMNS = ("month", "ticker", "market", "sector", "aum", "sector_rank")


def month_end_assets(daily_bars_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return month-end snapshots of tickers with a bar in that month and a profile by its end."""
    monthly_stats_df = daily_bars_df.groupBy(
        "ticker", month_start().alias("month")
    ).agg(
        count("*").alias("n_bars"),
        count("volume").alias("n_volumes"),
        F.sum(col("volume").cast("double")).alias("total_volume"),
    )
    snapshots_df = profiles_df.select(
        "ticker",
        month_start(to_utc_date("fetched_at")).alias("month"),
        "fetched_at",
        struct("sector", "aum").alias("profile"),
    )
    latest_df = latest_per_key(snapshots_df, ["ticker", "month"], ["fetched_at"]).drop(
        "fetched_at"
    )

    # The default range frame includes both the stats row and the profile row for the current month,
    # so that month's latest profile is used.
    window = Window.partitionBy("ticker").orderBy("month")
    total_volume, n_volumes = (
        F.sum(name).over(window) for name in ("total_volume", "n_volumes")
    )
    cumulative_df = monthly_stats_df.unionByName(
        latest_df, allowMissingColumns=True
    ).withColumns(
        {
            "profile": last("profile", ignorenulls=True).over(window),
            "n_days": F.sum("n_bars").over(window),
            "avg_volume": try_divide(total_volume, n_volumes),
        }
    )
    candidates_df = cumulative_df.where(isnotnull("n_bars") & isnotnull("profile"))
    return candidates_df.select("month", "ticker", "profile.*", "n_days", "avg_volume")


def monthly_candidates(
    inputs: Inputs, period: Period, months: Sequence[date] | None = None
) -> DataFrame:
    """Return `month_end_assets` with sector overrides for `months` (default: the whole period)."""
    versions_df = normalize_bars(bars_in_period(inputs.price_bars(), period)).drop(
        "close"
    )
    daily_bars_df = get_latest_versions(versions_df, by_month=True)
    assets_df = month_end_assets(
        daily_bars_df, parse_snapshots(inputs.instrument_profiles())
    )
    filtered_df = assets_df.where(in_months("month", months or period.months()))
    return override_sectors(filtered_df, inputs.sector_overrides())


def select_monthly(
    inputs: Inputs, period: Period, screen: Screen, months: Sequence[date] | None = None
) -> DataFrame:
    """Select the month-end universe for each of `months` (default: the whole period)."""
    eligible_df = monthly_candidates(inputs, period, months).where(
        passes_screen(screen)
    )
    selected_df = Quotas(inputs.sector_quotas()).cut(
        eligible_df, asset_order(), per=["month"]
    )
    return selected_df.select(*MONTHLY_COLUMNS)


def store_by_month(
    store: Store, table: str, df: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Overwrite the given month partitions and read them back. Assumes quotas keep them small."""
    store.replace_partitions(
        table, repartition_across_cores(df, "month"), "month", months
    )
    return store.read(table).where(in_months("month", months))


def find_selection_changes(
    selection_df: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Return month-over-month entries, exits and sector changes for each of `months`."""
    ranks_df = selection_df.select("month", "ticker", "sector", "sector_rank")
    current_df = ranks_df.toDF("month", "ticker", "new_sector", "new_rank")
    previous_df = ranks_df.toDF("month", "ticker", "old_sector", "old_rank")
    previous_df = previous_df.withColumn("month", add_months("month", 1))
    change = (
        when(isnull("old_rank"), "enter")
        .when(isnull("new_rank"), "exit")
        .when(col("old_sector") != col("new_sector"), "move")
    )
    diff_df = previous_df.join(current_df, ["month", "ticker"], "full").withColumn(
        "change", change
    )
    return diff_df.where(isnotnull("change") & in_months("month", months)).select(
        "month", "ticker", "change", "old_sector", "old_rank", "new_sector", "new_rank"
    )
