"""Parse per-symbol CSV downloads into bars and upsert them into the stored bar table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    posexplode_outer,
    right,
    struct,
    when,
)

from marketpanel.functions import csv_text
from marketpanel.functions.dates import (
    month_start,
    parse_day,
    parse_instant,
    to_utc_date,
)
from marketpanel.functions.numbers import (
    parse_number,
    parse_whole_number,
    valid_price,
    valid_volume,
)
from marketpanel.operators.rows import (
    repartition_for_sort,
    latest_per_key,
    with_column_no_pushdown,
)
from marketpanel.plans.ingest.bars import DAILY_COLUMNS
from marketpanel.sources.scratch import materialize, release
from marketpanel.sources.store import Store

BARS_TABLE = "bars"
QUARANTINE_TABLE = "bar_file_quarantine"

STACK_COLUMNS = (
    "file_id",
    "line_no",
    "ticker",
    "local_date",
    "date",
    "adj_close",
    "volume",
)

_REQUIRED_COLUMNS = {"date_at": "DATE", "close_at": "CLOSE", "volume_at": "VOLUME"}


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files into one row per data line, with a rejection `reason` that is null if valid.

    A file that fails file-level validation produces a single row with a null `line_no`.
    """
    lines = col("lines")
    with_lines = with_column_no_pushdown(
        files, "lines", csv_text.split_lines(col("body"))
    )
    with_header = with_column_no_pushdown(
        with_lines, "header", csv_text.parse_header(lines)
    )
    column_indexes = {
        index_col: csv_text.find_column_index(col("header"), name)
        for index_col, name in _REQUIRED_COLUMNS.items()
    }
    has_missing_column = isnull("date_at") | isnull("close_at") | isnull("volume_at")
    file_reason = (
        when(isnull("header"), "empty")
        .when(has_missing_column, "missing_column")
        .when(array_size(lines) < 2, "no_data_lines")
    )
    validated = with_column_no_pushdown(
        with_header.withColumns({**column_indexes, "width": array_size("header")}),
        "fault",
        file_reason,
    )

    data_lines = when(isnull("fault"), csv_text.get_data_lines(lines))
    exploded = validated.select(
        "*", posexplode_outer(data_lines).alias("index", "line")
    )
    fields = col("fields")
    raw_timestamp = csv_text.get_field(fields, "date_at")
    timestamp = parse_instant(raw_timestamp)
    line_reason = when(array_size(fields) != col("width"), "field_count").when(
        timestamp.isNull(), "bad_date"
    )
    return with_column_no_pushdown(
        exploded, "fields", csv_text.fields_of(col("line"))
    ).select(
        "file_id",
        (col("index") + 1).alias("line_no"),
        "ticker",
        parse_day(raw_timestamp).alias("local_date"),
        to_utc_date(timestamp).alias("date"),
        parse_number(csv_text.get_field(fields, "close_at")).alias("adj_close"),
        parse_whole_number(csv_text.get_field(fields, "volume_at")).alias("volume"),
        timestamp.alias("ts"),
        right(raw_timestamp, lit(6)).alias("utc_offset"),
        "fetched_at",
        "line",
        coalesce("fault", line_reason).alias("reason"),
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed.where(isnull("reason")).drop("line", "reason")


def as_price_bars(parsed: DataFrame) -> DataFrame:
    """Convert valid lines to the price feed schema, using their UTC offset as the time zone."""
    return filter_valid_lines(parsed).select(
        "ticker",
        "ts",
        col("utc_offset").alias("exchange_tz"),
        col("adj_close").alias("close"),
        "volume",
        "fetched_at",
    )


def quarantine_bad_lines(parsed: DataFrame, store: Store) -> None:
    """Merge invalid lines and files into the quarantine table, dropping duplicates."""
    invalid = parsed.select("file_id", "line_no", "ticker", "reason", "line").dropna(
        subset="reason"
    )
    store.merge(
        QUARANTINE_TABLE,
        invalid,
        lambda stored, updates: stored.unionByName(updates).distinct(),
    )


def store_bars(daily_bars: DataFrame, store: Store) -> None:
    """Initialize the bar table from current daily bars that are already partitioned by `month`."""
    rows = daily_bars.select(*DAILY_COLUMNS, lit("kept").alias("origin"), "month")
    store.replace(BARS_TABLE, rows, partition_by="month")


def merge_downloads(files: DataFrame, store: Store) -> DataFrame:
    """Upsert downloads into the bar table and return it, rewriting only the affected months."""
    parsed = parse_lines(files)
    quarantine_bad_lines(parsed, store)
    versions = filter_valid_lines(parsed).select(
        "ticker",
        col("local_date").alias("date"),
        valid_price(col("adj_close")).alias("close"),
        valid_volume(col("volume")).alias("volume"),
        "fetched_at",
        "file_id",
        "line_no",
    )
    latest = latest_per_key(
        versions, ["ticker", "date"], ["fetched_at", "file_id", "line_no"]
    )
    updates = latest.drop("file_id", "line_no").withColumns(
        {"origin": lit("inserted"), "month": month_start()}
    )
    updates = materialize(updates)
    store.merge_partitions(BARS_TABLE, updates, _upsert, "month", laid_out=True)
    release(updates)
    return store.read(BARS_TABLE).drop("month")


def _upsert(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert new bars, and replace a stored bar only if its update was fetched strictly later."""
    keys = ["month", "ticker", "date"]
    is_new = col("is_new")
    values = struct("close", "volume", "fetched_at", "origin")
    rows = stored.withColumn("is_new", lit(False))
    rows = rows.unionByName(updates.withColumn("is_new", lit(True)))
    grouped = repartition_for_sort(rows, *keys, in_order=True).groupBy(*keys)
    version_pairs = grouped.agg(
        F.max(when(~is_new, values)).alias("old"),
        F.max(when(is_new, values)).alias("new"),
    )
    old, new = col("old"), col("new")
    bar = (
        when(old.isNull(), new)
        .when(
            new["fetched_at"] > old["fetched_at"],
            new.withField("origin", lit("replaced")),
        )
        .otherwise(old)
    )
    return version_pairs.withColumn("bar", bar).select(
        "ticker", "date", "bar.*", "month"
    )
