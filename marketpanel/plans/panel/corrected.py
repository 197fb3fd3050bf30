"""Research panels with one bar per ticker and exchange date, built to avoid look-ahead bias."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_add,
    isnotnull,
    last,
    lit,
    max_by,
    struct,
    when,
)

from marketpanel.config import INDICATORS, MACRO_COLUMNS
from marketpanel.functions.dates import to_utc_date
from marketpanel.operators.asof import join_as_of
from marketpanel.operators.rows import latest_per_key
from marketpanel.plans.ingest import macro
from marketpanel.plans.ingest.profiles import PROFILE_COLUMNS
from marketpanel.sources.schemas import PANEL_COLUMNS
from marketpanel.sources.scratch import materialize


def build_as_of_panel(
    daily_bars: DataFrame, instruments: DataFrame, macro_table: DataFrame
) -> DataFrame:
    """Join current bars to current profiles and to the latest macro values as of each bar's date."""
    enriched = daily_bars.withColumnRenamed("close", "adj_close").join(
        instruments, "ticker"
    )
    return join_as_of(enriched, macro_table, MACRO_COLUMNS).select(*PANEL_COLUMNS)


def build_point_in_time_panel(
    daily_bars: DataFrame, snapshots: DataFrame, parsed_files: DataFrame
) -> DataFrame:
    """Join current bars to only the profiles and macro files fetched before each bar's date."""
    enriched = with_point_in_time_profiles(
        daily_bars.withColumnRenamed("close", "adj_close"), snapshots
    )
    joined = join_as_of(
        enriched, materialize(_get_point_in_time_macro(parsed_files)), MACRO_COLUMNS
    )
    macro_values = {column: col(column)["value"] for column in MACRO_COLUMNS}
    return joined.withColumns(macro_values).select(*PANEL_COLUMNS)


def _available_from() -> Column:
    """Return the first UTC date that starts strictly after `fetched_at`."""
    return date_add(to_utc_date("fetched_at"), 1).alias("date")


def with_point_in_time_profiles(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the fields of the ticker's latest profile fetched before each row's date.

    The rows are unioned with at most one profile per ticker and date, which is then forward-filled.
    """
    profile = struct(*PROFILE_COLUMNS).alias("profile")
    history = snapshots.select("ticker", _available_from(), "fetched_at", profile)
    updates = latest_per_key(history, ["ticker", "date"], ["fetched_at"])
    timeline = df.withColumn("is_bar", lit(True)).unionByName(
        updates.withColumn("is_bar", lit(False)), allowMissingColumns=True
    )
    window = Window.partitionBy("ticker").orderBy("date", "is_bar")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = timeline.withColumn(
        "profile", last("profile", ignorenulls=True).over(window)
    )
    return filled.where("is_bar").select(*df.columns, "profile.*")


def _get_point_in_time_macro(parsed_files: DataFrame) -> DataFrame:
    """Return the last non-null value of each indicator's latest file per availability date.

    Values are wrapped in structs so that an all-null file still supersedes the previous one.
    """
    observations = macro.explode_observations(parsed_files)
    deduplicated = latest_per_key(
        observations, [*macro.FILE_COLUMNS, "date"], ["line_no"]
    )
    latest_value = max_by("value", when(isnotnull("value"), col("date"))).alias("value")
    files = deduplicated.groupBy(*macro.FILE_COLUMNS).agg(latest_value)
    value_struct = struct("fetched_at", "file_id", "value").alias("value")
    return macro.align_series(
        files.select("series_id", _available_from(), value_struct), INDICATORS
    )
