"""Coverage, revision and schema drift audits for the macro and profile feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    year,
)

from marketpanel.functions.dates import to_utc_date
from marketpanel.functions.numbers import parse_number
from marketpanel.operators.ordered import with_row_number
from marketpanel.plans.ingest import macro
from marketpanel.plans.ingest.profiles import with_entries
from marketpanel.sources.scratch import materialize

FILES_PER_CHUNK = 1024


def summarize_macro_files(parsed: DataFrame) -> DataFrame:
    """Return each macro file's status and, if accepted, its coverage and whether it is current."""
    dates = col("observations.date")
    missing = F.filter("observations", lambda obs: parse_number(obs["text"]).isNull())
    file_stats = materialize(
        parsed.select(
            *macro.FILE_COLUMNS,
            "status",
            array_size("observations").cast("bigint").alias("n_lines"),
            array_size(missing).cast("bigint").alias("n_missing"),
            array_size(array_distinct(dates)).cast("bigint").alias("n_dates"),
            array_min(dates).alias("first_date"),
            array_max(dates).alias("last_date"),
        )
    )
    current = macro.get_latest_accepted_files(file_stats).select(
        "file_id", lit(True).alias("is_current")
    )
    return (
        file_stats.join(current, "file_id", "left")
        .fillna(False, "is_current")
        .drop("fetched_at")
    )


def find_revised_observations(
    parsed: DataFrame, files_per_chunk: int = FILES_PER_CHUNK
) -> DataFrame:
    """Return the observations whose value changed between downloads.

    A series can be downloaded any number of times, so its files are numbered and split into
    bounded chunks (the `run` column). Changes are counted within chunks, then between them.
    """
    accepted = parsed.where(col("status") == macro.ACCEPTED)
    numbered = with_row_number(
        accepted, "file_no", ["series_id"], ["fetched_at", "file_id"]
    )
    lines = macro.explode_observations(numbered, keep=["series_id", "file_no"])
    lines = lines.withColumn("run", floor(col("file_no") / files_per_chunk))

    chunk_window = Window.partitionBy("series_id", "date", "run").orderBy(
        "file_no", "line_no"
    )
    is_last_line = ~lead("file_no").over(chunk_window).eqNullSafe(col("file_no"))
    values = lines.withColumn("is_last_line", is_last_line).where("is_last_line")
    versions = values.withColumns(
        {
            "n_files": lit(1),
            "n_changes": lit(0),
            "first_value": col("value"),
            "last_value": col("value"),
        }
    )
    chunk_summaries = _merge_version_summaries(
        versions, ["series_id", "date", "run"], "file_no"
    )
    return _merge_version_summaries(
        chunk_summaries, ["series_id", "date"], "run"
    ).where(col("n_changes") > 0)


def _merge_version_summaries(
    summaries: DataFrame, keys: list[str], order_col: str
) -> DataFrame:
    """Merge consecutive version summaries per key, also counting changes at their boundaries."""
    previous = lag(struct("last_value")).over(
        Window.partitionBy(*keys).orderBy(order_col)
    )
    with_previous = summaries.withColumn("before", previous)
    changed = isnotnull("before") & ~col("before.last_value").eqNullSafe(
        col("first_value")
    )
    return with_previous.groupBy(*keys).agg(
        F.sum("n_files").alias("n_files"),
        (F.sum("n_changes") + count_if(changed)).alias("n_changes"),
        min_by("first_value", order_col).alias("first_value"),
        max_by("last_value", order_col).alias("last_value"),
    )


def key_coverage(profiles: DataFrame) -> DataFrame:
    """Count the profiles and tickers that contain each top-level JSON key, per year."""
    # A sentinel entry with a null key represents the profile, so one pass counts keys and profiles.
    sentinel = struct(lit(None).cast("string").alias("key"), lit("").alias("value"))
    indexed_entries = posexplode(array_append("entries", sentinel)).alias("at", "entry")
    exploded = with_entries(profiles).select("ticker", "fetched_at", indexed_entries)
    keys = exploded.groupBy(
        "ticker", "fetched_at", col("entry.key").alias("key_name")
    ).agg(min_by(isnull("entry.value"), "at").alias("is_null"))
    counts = materialize(
        keys.groupBy(year(to_utc_date("fetched_at")).alias("year"), "key_name").agg(
            count("*").alias("n_present"),
            count_if("is_null").alias("n_null"),
            count_distinct("ticker").alias("n_tickers"),
        )
    )
    totals = counts.where(isnull("key_name")).select(
        "year", counts.n_present.alias("n_profiles")
    )
    coverage = counts.where(isnotnull("key_name")).join(totals, "year")
    return coverage.select(
        "year", "key_name", "n_profiles", "n_present", "n_null", "n_tickers"
    )
