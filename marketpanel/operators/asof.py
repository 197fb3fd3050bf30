"""As-of joins to tables that have at most one row per calendar day.

The size of such a table is bounded by its date range, regardless of source data volume: a decade is
under 4,000 rows. It is therefore sorted in one task and broadcast, so the large side is never
shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    concat,
    dayofyear,
    explode,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

# One slot for the start of the year, plus one per day.
_SLOTS_PER_YEAR = 367
_LAST_YEAR = 9999


def broadcast_calendar(calendar: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with a fixed number of rows per calendar day or month."""
    return broadcast(calendar)


def calendar_window(column: str = "date") -> WindowSpec:
    """Return an unpartitioned, time-ordered window for a calendar-sized table."""
    return Window.orderBy(column)


def forward_fill(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill each column with its latest non-null value on or before each date."""
    window = calendar_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_columns = [
        last(name, ignorenulls=True).over(window).alias(name) for name in columns
    ]
    return series.select("date", *filled_columns)


def join_as_of(
    df: DataFrame, series: DataFrame, columns: Sequence[str], on: Column | str = "date"
) -> DataFrame:
    """Add each column's latest non-null value dated on or before `on`, or null if there is none.

    `series` has one row per `date`. To make this an equi-join, each row is exploded into the days
    until the next row or the end of its year, plus each later year start at which it is still
    current. However sparse its dates are, the series thus grows by at most a year of daily rows for
    each year with data, and by one row for every other year.
    """
    intervals = forward_fill(series, columns).select(
        "date", struct(*columns).alias("values")
    )
    intervals = intervals.withColumn("next", lead("date").over(calendar_window()))
    year = F.year("date")
    next_year = coalesce(F.year("next"), lit(_LAST_YEAR))
    year_end = year * _SLOTS_PER_YEAR + _SLOTS_PER_YEAR - 1
    day_slots = sequence(_date_slot("date"), least(_date_slot("next") - 1, year_end))
    later_years = when(next_year > year, sequence(year + 1, next_year)).otherwise(
        array()
    )
    slots = concat(day_slots, transform(later_years, lambda y: y * _SLOTS_PER_YEAR))
    calendar = intervals.select(explode(slots), "values")

    join_keys = {"_day": _date_slot(on), "_year": F.year(on) * _SLOTS_PER_YEAR}
    joined = df.withColumns(join_keys)
    for key in join_keys:
        joined = joined.join(
            broadcast_calendar(calendar.toDF(key, f"{key}_values")), key, "left"
        )
    values = coalesce("_day_values", "_year_values")
    return joined.select(*df.columns, *(values[name].alias(name) for name in columns))


def _date_slot(date: Column | str) -> Column:
    return F.year(date) * _SLOTS_PER_YEAR + dayofyear(date)
