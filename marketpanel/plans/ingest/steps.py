"""Individual parsing steps that run over entire feeds, for debugging unexpected values."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, isnotnull, posexplode

from marketpanel.config import INDICATORS
from marketpanel.functions import csv_text
from marketpanel.functions.dates import to_exchange_date, parse_day, to_utc_date
from marketpanel.functions.numbers import finite_or_null, parse_number
from marketpanel.functions.tickers import is_uk
from marketpanel.operators.rows import repartition_if_small, stack
from marketpanel.plans.ingest import bar_files, macro, profiles
from marketpanel.sources.inputs import Data, Inputs


def header_normalize(spark: SparkSession, data: Data) -> DataFrame:
    """List each macro file's column names, trimmed and uppercased."""
    files = macro.locate_columns(Inputs(spark, data).macro_files())
    return files.select("file_id", posexplode("header").alias("position", "name"))


def series_column_detect(spark: SparkSession, data: Data) -> DataFrame:
    """Return the date and value columns detected in each macro file."""
    files = macro.locate_columns(Inputs(spark, data).macro_files())
    return files.where(isnotnull("header")).select(
        "file_id",
        "series_id",
        get("header", "date_at").alias("date_column"),
        get("header", "value_at").alias("value_column"),
    )


def date_parse(spark: SparkSession, data: Data) -> DataFrame:
    """Return each distinct date string in the macro files with its count and parsed date."""
    date_counts = (
        _read_macro_lines(spark, data)
        .groupBy("date_text")
        .agg(count("*").alias("n_lines"))
    )
    return date_counts.withColumn("date", parse_day(col("date_text")))


def numeric_coerce(spark: SparkSession, data: Data) -> DataFrame:
    """Return each distinct value string in the macro files with its count and parsed number."""
    value_counts = (
        _read_macro_lines(spark, data)
        .groupBy("value_text")
        .agg(count("*").alias("n_lines"))
    )
    return value_counts.withColumn("value", parse_number(col("value_text")))


def date_normalize_wall(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each macro line's wall-clock date, ignoring any time and UTC offset."""
    parsed_date = parse_day(col("date_text")).alias("date")
    return _read_macro_lines(spark, data).select(
        "file_id", "line_no", "date_text", parsed_date
    )


def series_lag(spark: SparkSession, data: Data) -> DataFrame:
    """Return the two required series in long format, lagging the UK index by one observation."""
    return macro.get_indicator_values(Inputs(spark, data).macro_files())


def macro_align(spark: SparkSession, data: Data) -> DataFrame:
    """Return the two required series in wide format, unlagged and sorted by date."""
    unlagged = [replace(indicator, lag=0) for indicator in INDICATORS]
    return macro.build_macro_table(Inputs(spark, data).macro_files(), unlagged).orderBy(
        "date"
    )


def date_normalize_utc(spark: SparkSession, data: Data) -> DataFrame:
    """Derive each raw bar's UTC date, as the standard panel does."""
    return (
        Inputs(spark, data)
        .price_bars()
        .select("ticker", "ts", to_utc_date("ts").alias("date"))
    )


def date_normalize_exchange(spark: SparkSession, data: Data) -> DataFrame:
    """Derive each raw bar's date in its exchange's time zone."""
    return (
        Inputs(spark, data)
        .price_bars()
        .select("ticker", "ts", to_exchange_date().alias("date"))
    )


def uk_suffix_match(spark: SparkSession, data: Data) -> DataFrame:
    """Flag whether each ticker in the price feed has the London suffix."""
    return (
        Inputs(spark, data)
        .price_bars()
        .select("ticker")
        .distinct()
        .withColumn("is_uk", is_uk())
    )


def stack_batches(spark: SparkSession, data: Data) -> DataFrame:
    """Union the bars from the price feed and the CSV files, keeping duplicates."""
    inputs = Inputs(spark, data)
    csv_bars = bar_files.as_price_bars(bar_files.parse_lines(inputs.bar_files()))
    return stack([inputs.price_bars(), csv_bars]).withColumn(
        "close", finite_or_null(col("close"))
    )


def profile_defaults(spark: SparkSession, data: Data) -> DataFrame:
    """Return each valid profile's sector and yield, using defaults for missing keys."""
    return (
        profiles.parse_snapshots(Inputs(spark, data).instrument_profiles())
        .drop("aum")
        .distinct()
    )


def aum_fallback(spark: SparkSession, data: Data) -> DataFrame:
    """Return each valid profile's AUM: fund assets, falling back to market cap and then zero."""
    snapshots = profiles.parse_snapshots(Inputs(spark, data).instrument_profiles())
    return snapshots.select("ticker", "fetched_at", "aum").distinct()


def _read_macro_lines(spark: SparkSession, data: Data) -> DataFrame:
    """Read the raw date and value strings of every data line, including those in rejected files."""
    files = macro.locate_columns(
        repartition_if_small(Inputs(spark, data).macro_files())
    )
    indexed_lines = posexplode(csv_text.get_data_lines(col("lines"))).alias(
        "index", "line"
    )
    fields = csv_text.fields_of(col("line"))
    return files.select("file_id", "date_at", "value_at", indexed_lines).select(
        "file_id",
        (col("index") + 1).alias("line_no"),
        csv_text.get_field(fields, "date_at").alias("date_text"),
        csv_text.get_field(fields, "value_at").alias("value_text"),
    )
