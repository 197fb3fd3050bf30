"""Detect gaps, stale prices, spikes and renamed symbols in the current price histories."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    row_number,
    sort_array,
    when,
)

from marketpanel.functions.dates import month_start
from marketpanel.functions.numbers import median_of_sorted
from marketpanel.functions.tickers import is_uk
from marketpanel.operators.asof import broadcast_calendar
from marketpanel.operators.components import with_component
from marketpanel.operators.fills import day_mask
from marketpanel.operators.joins import look_up
from marketpanel.operators.overlap import overlap_components
from marketpanel.operators.rows import with_column_no_pushdown
from marketpanel.plans.ingest.bars import ticker_window


def find_gaps(closes: DataFrame) -> DataFrame:
    """Return the gaps in each ticker's price history, measured in its market's trading days."""
    prices = closes.select(
        "ticker", when(is_uk(), "UK").otherwise("US").alias("market"), "date"
    )
    day_no = row_number().over(Window.partitionBy("market").orderBy("date"))
    calendar = prices.select("market", "date").distinct().withColumn("day_no", day_no)
    numbered = prices.join(broadcast_calendar(calendar), ["market", "date"], "left")
    n_missing = col("day_no") - lag("day_no").over(ticker_window()) - 1
    return numbered.select(
        "ticker",
        "market",
        lag("date").over(ticker_window()).alias("last_before"),
        col("date").alias("first_after"),
        n_missing.cast("bigint").alias("n_missing"),
    ).where(col("n_missing") > 0)


def find_stale_runs(priced_bars: DataFrame, min_days: int = 5) -> DataFrame:
    """Return runs of at least `min_days` consecutive identical closes."""
    price_changed = ~col("close").eqNullSafe(lag("close").over(ticker_window()))
    with_run_starts = priced_bars.withColumn("start", when(price_changed, col("date")))
    cumulative_window = ticker_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = with_run_starts.withColumn(
        "first_date", F.max("start").over(cumulative_window)
    )
    summaries = runs.groupBy("ticker", "first_date").agg(
        F.max("date").alias("last_date"),
        F.max("close").alias("close"),
        count("*").alias("n_days"),
        count_if(col("volume") > 0).alias("n_traded"),
    )
    return summaries.where(col("n_days") >= min_days)


def detect_spikes(closes: DataFrame) -> DataFrame:
    """Return the closes that are outliers relative to their rolling median."""
    return _flag_median_outliers(closes).where(isnotnull("direction"))


def remove_spikes(closes: DataFrame) -> DataFrame:
    """Drop the closes flagged by `detect_spikes`."""
    return (
        _flag_median_outliers(closes).where(isnull("direction")).select(*closes.columns)
    )


def _flag_median_outliers(
    closes: DataFrame, half_window: int = 5, factor: float = 2.0
) -> DataFrame:
    """Set `direction` on closes above `median * factor` or below `median / factor`.

    The rolling median uses a centred window with `half_window` rows on each side.
    """
    window_closes = collect_list("close").over(
        ticker_window().rowsBetween(-half_window, half_window)
    )
    windowed = closes.withColumn("nearby", window_closes)
    with_sorted_closes = with_column_no_pushdown(
        windowed, "sorted", sort_array("nearby")
    )
    close = col("close")
    median = col("local_median")
    direction = when(close > median * factor, "high").when(
        close < median / factor, "low"
    )
    return (
        with_sorted_closes.withColumn("local_median", median_of_sorted(col("sorted")))
        .withColumns({"ratio": close / median, "direction": direction})
        .drop("nearby", "sorted")
    )


def find_alias_groups(daily_bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Group symbols into connected components of aliases.

    Two symbols are linked if they share at least `min_days` identical bars with positive volume.
    `daily_bars` must have `ticker`, `date`, `close` and `volume`, and is scanned several times.
    """
    traded = daily_bars.where(isnotnull("close") & (col("volume") > 0))
    components = overlap_components(
        traded.withColumnRenamed("ticker", "owner"), min_days
    )

    ticker_months = daily_bars.groupBy("ticker", month_start().alias("month")).agg(
        day_mask().alias("days")
    )
    ticker_months = with_component(ticker_months, components, "ticker", "group_ticker")
    members = ticker_months.select("ticker", "group_ticker").distinct()
    group_sizes = members.groupBy("group_ticker").agg(count("*").alias("group_size"))
    group_months = ticker_months.groupBy("group_ticker", "month").agg(
        bit_or("days").alias("days")
    )
    day_counts = group_months.groupBy("group_ticker").agg(
        F.sum(bit_count("days")).alias("group_days")
    )
    groups = group_sizes.join(day_counts, "group_ticker")
    return look_up(members, groups, ["group_ticker"]).select("ticker", *groups.columns)
