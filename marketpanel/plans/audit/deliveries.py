"""Data quality checks on raw delivered bars, including duplicates and revisions."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    isnotnull,
    isnull,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    substring,
    weekday,
    xxhash64,
    year,
)

from marketpanel.functions.dates import (
    to_exchange_date,
    is_exchange_midnight,
    month_start,
    to_utc_date,
)
from marketpanel.functions.numbers import (
    finite_or_null,
    valid_price,
    has_multiple_values,
)
from marketpanel.functions.text import get_matching_labels
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.operators.ordered import OrderedGroups
from marketpanel.operators.rows import repeat_rows
from marketpanel.plans.ingest.bars import repartition_by_ticker_month
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store

VALID_BARS_TABLE = "valid_bars"
QUARANTINED_BARS_TABLE = "quarantined_bars"

ROWS_PER_TASK = 100_000
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 5000
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a 0.8% standard error.
SKETCH_BITS = 14


def validate_bars(bars: DataFrame, store: Store) -> DataFrame:
    """Write deduplicated valid bars and quarantine all other rows with the rules they violate.

    Returns one row per delivery and violated rule.
    """
    is_close_missing = isnull("close") | isnan("close")
    violations = {
        "close_missing": is_close_missing,
        "close_invalid": ~is_close_missing & valid_price(col("close")).isNull(),
        "volume_missing": isnull("volume"),
        "volume_negative": col("volume") < 0,
        "not_midnight": ~is_exchange_midnight(),
    }
    is_invalid = reduce(or_, violations.values())

    def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.columns).agg(count("*").alias("n_copies"))

    n_copies = col("n_copies")
    deduplicated = deduplicate_with_counts(
        repartition_by_ticker_month(bars).where(~is_invalid)
    ).drop("utc_month")
    valid = store.replace(VALID_BARS_TABLE, deduplicated)
    duplicates = valid.where(n_copies > 1).withColumn("n_set_aside", n_copies - 1)
    invalid = deduplicate_with_counts(bars.where(is_invalid)).withColumn(
        "n_set_aside", n_copies
    )
    violated_rules = get_matching_labels(**violations, repeated=n_copies > 1)
    flagged = invalid.unionByName(duplicates).withColumn("rules", violated_rules)
    copies = repeat_rows(flagged, "n_set_aside", "copy_no").drop("n_set_aside")
    quarantined = store.replace(QUARANTINED_BARS_TABLE, copies)
    return quarantined.where(col("copy_no") == 0).select(
        "ticker", "ts", "fetched_at", explode("rules").alias("rule"), "n_copies"
    )


def count_date_shifts(bars: DataFrame) -> DataFrame:
    """Count bars whose UTC date differs from their exchange-local date, per exchange and year."""
    distinct_bars = bars.select("ticker", "exchange_tz", "ts").distinct()
    bar_dates = distinct_bars.withColumns(
        {"local": to_exchange_date(), "utc": to_utc_date("ts")}
    )
    shifts_to_weekend = (weekday("utc") >= 5) & (weekday("local") < 5)
    return bar_dates.groupBy("exchange_tz", year("local").alias("year")).agg(
        count("*").alias("n_bars"),
        count_if(col("local") != col("utc")).alias("n_shifted"),
        count_if(shifts_to_weekend).alias("n_onto_weekend"),
        count_if(month_start("local") != month_start("utc")).alias("n_other_month"),
    )


def find_revisions(bars: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each version of a bar that differs from its previous version.

    Versions are shuffled once, by ticker and month, and sorted within partitions. Skewed bars (more
    than `rows_per_task` versions) are split off first and, if they changed, sorted across tasks.
    """
    keys = ["ticker", "ts"]
    value_cols = ["fetched_at", "close", "volume"]
    versions = bars.withColumn("close", finite_or_null(col("close"))).select(
        *keys, *value_cols
    )
    versions = versions.dropna(subset=keys)
    skewed_keys = _find_skewed_bars(versions, rows_per_task)
    has_skew = not skewed_keys.isEmpty()
    non_skewed = (
        versions.join(broadcast_if_small(skewed_keys), keys, "anti")
        if has_skew
        else versions
    )

    bar_window = Window.partitionBy(*keys, "utc_month").orderBy("fetched_at")
    paired = repartition_by_ticker_month(non_skewed).withColumn(
        "old", lag(struct(*value_cols)).over(bar_window)
    )
    paired = paired.drop("utc_month")
    if has_skew:
        revised_keys = broadcast_if_small(skewed_keys.where("changed"))
        skewed_versions = versions.join(revised_keys, keys, "semi").distinct()
        ordered_groups = OrderedGroups.of(
            skewed_versions, keys, ["fetched_at"]
        ).with_previous("old", value_cols)
        paired = paired.unionByName(ordered_groups.rows)
    is_unchanged = paired.close.eqNullSafe(paired.old.close) & paired.volume.eqNullSafe(
        paired.old.volume
    )
    return paired.where(isnotnull("old") & ~is_unchanged).select(
        *keys,
        "fetched_at",
        col("old.fetched_at").alias("previous_fetched_at"),
        col("old.close").alias("old_close"),
        col("close").alias("new_close"),
        col("old.volume").alias("old_volume"),
        col("volume").alias("new_volume"),
    )


def _find_skewed_bars(versions: DataFrame, max_versions: int) -> DataFrame:
    """Return bars with more than `max_versions` versions, flagging whether each ever `changed`.

    Counting by ticker first needs only a tiny shuffle and filters out nearly all tickers.
    """
    hot_tickers = (
        versions.groupBy("ticker")
        .count()
        .where(col("count") > max_versions)
        .select("ticker")
    )
    candidates = versions.join(
        broadcast_if_small(materialize(hot_tickers)), "ticker", "semi"
    )
    version_counts = candidates.groupBy("ticker", "ts").agg(
        (_has_multiple_values("close") | _has_multiple_values("volume")).alias(
            "changed"
        ),
        count("*").alias("count"),
    )
    return materialize(version_counts.where(col("count") > max_versions).drop("count"))


def _has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks for multiple distinct values, counting null as a value."""
    return has_multiple_values(column) | has_multiple_values(isnull(column))


def volume_percentiles(
    bars: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of daily volume per exchange and year."""
    quantiles = [pct / 100 for pct in percentiles]
    grouped = bars.where(col("volume") >= 0).groupBy(
        "exchange_tz", year(to_exchange_date()).alias("year")
    )
    summaries = grouped.agg(
        count("*").alias("n_rows"),
        percentile_approx("volume", quantiles, PERCENTILE_ACCURACY).alias("volumes"),
    )
    volume_by_pct = map_from_arrays(lit(list(percentiles)), "volumes")
    exploded = summaries.select("*", explode(volume_by_pct).alias("pct", "volume"))
    return exploded.select("exchange_tz", "year", "pct", "n_rows", "volume")


def estimate_active_tickers(bars: DataFrame) -> DataFrame:
    """Count rows with positive volume and estimate their distinct tickers per exchange and period.

    Only monthly HLL sketches are built from the rows; yearly and overall estimates merge them.
    """
    traded = bars.where(col("volume") > 0).withColumn(
        "month", month_start(to_exchange_date())
    )
    ticker_months = traded.groupBy("exchange_tz", "month", "ticker").count()
    monthly_sketches = ticker_months.groupBy("exchange_tz", "month").agg(
        F.sum("count").alias("n_rows"),
        # Hash first because the sketch would ignore an empty-string ticker.
        hll_sketch_agg(xxhash64("ticker"), SKETCH_BITS).alias("sketch"),
    )
    month_str = col("month").cast("string")
    periods = array(substring(month_str, 1, 7), substring(month_str, 1, 4), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("exchange_tz", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_tickers"),
        )
    )
