"""Parse CSV downloads of macroeconomic series into one table keyed by date.

Each download contains the full history of its series. Files are parsed and validated within a
single row, so no shuffle occurs until the accepted lines are needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_size,
    coalesce,
    col,
    collect_set,
    desc,
    exists,
    explode,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    months_between,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from marketpanel.config import INDICATORS, Indicator
from marketpanel.errors import InputError
from marketpanel.functions import csv_text
from marketpanel.functions.dates import month_start, parse_day
from marketpanel.functions.numbers import parse_number
from marketpanel.operators.rows import (
    repartition_if_small,
    stack,
    top_per_key,
    with_column_no_pushdown,
)
from marketpanel.sources.scratch import materialize

ACCEPTED = "accepted"
FILE_COLUMNS = ("file_id", "series_id", "fetched_at")
REJECTED_TABLE = "rejected_macro_files"

# Number of latest downloads to parse per series on each attempt to find an accepted file.
SEARCH_DEPTHS = (4, 64)


def locate_columns(files: DataFrame) -> DataFrame:
    """Add each file's `lines`, its `header`, and the indexes of its date and value columns.

    The date column is the first one named DATE, falling back to the first column. The value
    column is the first remaining one.
    """
    lines = when(col("http_status") == 200, csv_text.split_lines(col("body")))
    with_lines = with_column_no_pushdown(files, "lines", lines)
    with_header = with_column_no_pushdown(
        with_lines, "header", csv_text.parse_header(col("lines"))
    )
    date_index = coalesce(csv_text.find_column_index(col("header"), "DATE"), lit(0))
    with_date_index = with_column_no_pushdown(with_header, "date_at", date_index)
    return with_date_index.withColumn(
        "value_at", when(col("date_at") == 0, 1).otherwise(0)
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Return each file's `status` and, if accepted, its `observations` in line order."""

    def parse_observation(fields: Column) -> Column:
        return struct(
            parse_day(csv_text.get_field(fields, "date_at")).alias("date"),
            csv_text.get_field(fields, "value_at").alias("text"),
        )

    rows = transform(csv_text.get_data_lines(col("lines")), csv_text.fields_of)
    parsed = with_column_no_pushdown(
        locate_columns(files), "parsed", transform(rows, parse_observation)
    )
    status = (
        when(col("http_status") != 200, "http_error")
        .when(zeroifnull(array_size("parsed")) == 0, "empty")
        .when(array_size("header") < 2, "no_value_column")
        .when(exists("parsed", lambda obs: obs["date"].isNull()), "bad_date")
        .otherwise(ACCEPTED)
    )
    return with_column_no_pushdown(parsed, "status", status).select(
        *FILE_COLUMNS,
        "status",
        when(col("status") == ACCEPTED, col("parsed")).alias("observations"),
    )


def get_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their rejection `reason`."""
    rejected = parsed.where(col("status") != ACCEPTED)
    return rejected.select(*FILE_COLUMNS, col("status").alias("reason"))


def explode_observations(
    parsed: DataFrame, keep: Sequence[str] = FILE_COLUMNS
) -> DataFrame:
    """Explode accepted files into one typed row per data line, retaining the `keep` columns."""
    lines = parsed.select(*keep, posexplode("observations").alias("index", "line"))
    return lines.select(
        *keep,
        (col("index") + 1).alias("line_no"),
        col("line.date").alias("date"),
        parse_number(col("line.text")).alias("value"),
    )


def get_latest_files(files: DataFrame, count: int = 1) -> DataFrame:
    """Return the latest `count` files per series by `fetched_at`, breaking ties by `file_id`."""
    latest_first = [desc("fetched_at"), desc("file_id")]
    return top_per_key(files, ["series_id"], latest_first, count, "_age").drop("_age")


def get_latest_accepted_files(parsed: DataFrame) -> DataFrame:
    """Return the latest accepted file per series from already parsed files."""
    return get_latest_files(parsed.where(col("status") == ACCEPTED))


def find_current_files(files: DataFrame) -> DataFrame:
    """Return the latest accepted file per series, parsing older downloads only when needed."""
    recent = materialize(
        get_latest_accepted_files(
            parse_files(get_latest_files(files, SEARCH_DEPTHS[0]))
        )
    )
    unresolved = files.join(recent, "series_id", "left_anti")
    return recent.unionByName(get_latest_accepted_files(parse_files(unresolved)))


def extract_series_values(current_files: DataFrame) -> DataFrame:
    """Return one `value` per `series_id` and `date`, keeping the last line for duplicate dates.

    Expects one file per series.
    """
    series_window = Window.partitionBy("series_id").orderBy("date", "line_no")
    is_last = ~lead("date").over(series_window).eqNullSafe(col("date"))
    lines = explode_observations(current_files).withColumn("is_last", is_last)
    return lines.where("is_last").select("series_id", "date", "value")


def lag_series(
    values: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Shift each indicator by its configured lag, measured in observations (including nulls)."""
    series_window = Window.partitionBy("series_id").orderBy("date")
    value = col("value")
    for indicator in indicators:
        if indicator.lag:
            lagged = lag("value", indicator.lag).over(series_window)
            value = when(col("series_id") == indicator.series_id, lagged).otherwise(
                value
            )
    return values.withColumn("value", value)


def align_series(
    values: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Pivot to one row per date and one column per indicator, leaving missing values null."""
    columns = [
        F.max(when(col("series_id") == indicator.series_id, col("value"))).alias(
            indicator.column
        )
        for indicator in indicators
    ]
    return values.groupBy("date").agg(*columns)


def filter_indicator_files(
    files: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Return the files that belong to the given indicators' series."""
    return files.where(
        col("series_id").isin([indicator.series_id for indicator in indicators])
    )


def get_indicator_values(
    files: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Return the indicators' current values with their lags applied.

    Raises `InputError` if any indicator has no accepted file.
    """
    missing_ids, results = [indicator.series_id for indicator in indicators], []
    for depth in (*SEARCH_DEPTHS, None):
        unresolved = files.where(col("series_id").isin(missing_ids))
        candidates = (
            get_latest_files(unresolved, depth)
            if depth
            else repartition_if_small(unresolved)
        )
        current_files = get_latest_accepted_files(parse_files(candidates))
        results.append(
            materialize(lag_series(extract_series_values(current_files), indicators))
        )
        accepted_ids = results[-1].agg(collect_set("series_id")).first()[0]
        missing_ids = [
            series_id for series_id in missing_ids if series_id not in accepted_ids
        ]
        if not missing_ids:
            return stack(results)
    raise InputError(
        f"no download of the macro series {', '.join(missing_ids)} was accepted"
    )


def build_macro_table(
    files: DataFrame, indicators: Sequence[Indicator] = INDICATORS
) -> DataFrame:
    """Build a wide table keyed by date from each indicator's latest accepted file."""
    return align_series(get_indicator_values(files, indicators), indicators)


def build_monthly_grid(values: DataFrame) -> DataFrame:
    """Resample each series to monthly frequency, forward-filling its latest non-null value.

    Each series spans from its own first month to the latest month of any series.
    """
    observation = when(isnotnull("value"), struct("date", "value"))
    monthly = values.groupBy("series_id", month_start().alias("from_month")).agg(
        F.max(observation).alias("latest"), F.count("value").alias("n_values")
    )
    monthly = materialize(monthly)
    end_month_exclusive = monthly.agg(add_months(F.max("from_month"), 1)).scalar()
    series_window = Window.partitionBy("series_id").orderBy("from_month")
    intervals = monthly.withColumns(
        {
            "latest": last("latest", ignorenulls=True).over(series_window),
            "next_month": lead("from_month").over(series_window),
        }
    )
    n_months = months_between(
        coalesce("next_month", end_month_exclusive), "from_month"
    ).cast("int")
    grid = intervals.select("*", n_months.alias("n_months")).withColumn(
        "offset", explode(sequence(lit(0), col("n_months") - 1))
    )
    return grid.select(
        "series_id",
        add_months("from_month", "offset").alias("month"),
        col("latest.value").alias("value"),
        col("latest.date").alias("value_date"),
        when(col("offset") == 0, col("n_values")).otherwise(0).alias("n_obs"),
    )
