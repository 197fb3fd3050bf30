"""Join a series to rows by exact date, then fill the gaps from other rows with the same key.

A naive window partitioned by key sends a hot key to one task, even if it has a third of all rows.
Instead, the rows are first aggregated to one bit mask of days per key and month. The windows run
over those masks, and each row then derives the source date of its value independently. The rows are
never sorted by key and are matched to the masks in one equi-join, where Spark can handle the skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    date_add,
    expr,
    length,
    lit,
    when,
)

from marketpanel.functions.dates import month_start
from marketpanel.operators.asof import broadcast_calendar
from marketpanel.operators.joins import sorted_lookup_join


def day_mask(condition: Column | None = None) -> Column:
    """Aggregate one month's dates into a bit mask, with bit `31 - d` set if day `d` is present."""
    bit = expr("shiftleft(1L, 31 - day(date))")
    return bit_or(bit if condition is None else when(condition, bit))


def first_day(mask: Column) -> Column:
    """Return the earliest date in a mask of the row's `month`, or null for an empty mask."""
    return when(mask > 0, date_add("month", 31 - length(F.bin(mask))))


def last_day(mask: Column) -> Column:
    """Return the latest date in a mask of the row's `month`, or null for an empty mask."""
    trailing_zeros = bit_count(mask.bitwiseAND(-mask) - 1)
    return when(mask > 0, date_add("month", 30 - trailing_zeros))


def match_days(
    masks: DataFrame, series: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_days`: each `month`'s `days` mask, limited to days the column is non-null."""
    series_masks = series.groupBy(month_start().alias("month")).agg(
        *(day_mask(col(name).isNotNull()).alias(f"{name}_days") for name in columns)
    )
    matched_masks = {
        f"{name}_days": col("days").bitwiseAND(coalesce(f"{name}_days", lit(0)))
        for name in columns
    }
    return masks.join(broadcast_calendar(series_masks), "month", "left").withColumns(
        matched_masks
    )


def plan_fills(
    matched_masks: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    backfill: bool = True,
) -> DataFrame:
    """Add `<column>_fallback`, each month's initial source date, to the result of `match_days`.

    This is the key's last matched date in an earlier month. If there is none and `backfill` is
    set, it is the key's first matched date overall.
    """
    by_month = Window.partitionBy(*keys).orderBy("month")
    prior_months = by_month.rowsBetween(Window.unboundedPreceding, -1)
    all_months = by_month.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fallbacks = {}
    for name in columns:
        mask = col(f"{name}_days")
        fallback = F.max(last_day(mask)).over(prior_months)
        if backfill:
            fallback = coalesce(fallback, F.min(first_day(mask)).over(all_months))
        fallbacks[f"{name}_fallback"] = fallback
    return matched_masks.withColumns(fallbacks)


def apply_fills(
    df: DataFrame,
    plan: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    in_month_order: bool = False,
) -> DataFrame:
    """Add each column's filled value, and its source date as `<column>_date`.

    Rows are inner-joined to `plan` by key and month, so they gain its other columns and unmatched
    rows are dropped. With `in_month_order`, the output is ordered for a table partitioned by `month`.
    """
    with_month = df.withColumn("month", month_start())
    if in_month_order:
        filled = sorted_lookup_join(with_month, plan, ["month", *keys])
    else:
        filled = with_month.join(plan, [*keys, "month"])
    month_to_date_mask = expr("shiftleft(-1L, 30 - datediff(date, month))")
    for name in columns:
        date_col = f"{name}_date"
        latest_in_month = last_day(col(f"{name}_days").bitwiseAND(month_to_date_mask))
        values = series.select(col("date").alias(date_col), name)
        filled = filled.withColumn(
            date_col, coalesce(latest_in_month, f"{name}_fallback")
        )
        filled = filled.join(broadcast_calendar(values), date_col, "left")
    return filled
