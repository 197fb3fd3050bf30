"""Manually maintained override rules that correct the feed's sectors."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from marketpanel.config import UNKNOWN_SECTOR, Period
from marketpanel.operators.joins import look_up
from marketpanel.plans.panel.load import Load
from marketpanel.sources.inputs import Inputs


def resolve_override_rules(overrides_df: DataFrame) -> DataFrame:
    """Select each ticker's `winner` rule by lowest priority number, then by sector name."""
    return overrides_df.groupBy("ticker").agg(
        F.min(struct("priority", "sector")).alias("winner")
    )


def override_sectors(df: DataFrame, overrides_df: DataFrame) -> DataFrame:
    """Overwrite the sector of every ticker that has an override. No rows are added or removed."""
    joined_df = look_up(df, resolve_override_rules(overrides_df), ["ticker"], "left")
    return joined_df.withColumn("sector", coalesce("winner.sector", "sector")).select(
        *df.columns
    )


def build_clean_load(inputs: Inputs, period: Period) -> Load:
    """Build the `Load` for the clean panel, applying overrides per ticker rather than per row."""
    load = Load.read(inputs, period)
    return replace(
        load, instruments=override_sectors(load.instruments, inputs.sector_overrides())
    )


def summarize_rule_effects(overrides_df: DataFrame, tickers_df: DataFrame) -> DataFrame:
    """Return the status of each distinct rule and the number of panel rows it changes."""
    rules_df = overrides_df.groupBy("ticker", "sector", "priority").agg(
        count("*").alias("n_copies")
    )
    feed_df = tickers_df.select("ticker", col("sector").alias("feed_sector"), "n_days")
    status = (
        when(isnull("n_days"), "no_ticker")
        .when(struct("priority", "sector") != col("winner"), "shadowed")
        .when(col("feed_sector") == col("sector"), "redundant")
        .when(coalesce("feed_sector", lit(UNKNOWN_SECTOR)) == UNKNOWN_SECTOR, "fills")
        .otherwise("replaces")
    )
    n_rows_changed = when(
        col("status").isin("fills", "replaces"), col("n_days")
    ).otherwise(0)
    return (
        look_up(
            rules_df,
            resolve_override_rules(overrides_df).join(feed_df, "ticker", "left"),
            ["ticker"],
        )
        .withColumn("status", status)
        .withColumn("n_rows_changed", n_rows_changed)
        .drop("winner", "n_days")
    )
