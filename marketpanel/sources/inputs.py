"""Readers for raw feeds and manually maintained reference data, using explicit schemas."""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, xxhash64

from marketpanel.config import STANDARD_OVERRIDES, STANDARD_QUOTAS
from marketpanel.errors import InputError
from marketpanel.functions.dates import utc_midnight
from marketpanel.operators.rows import literal_rows, repartition_if_small
from marketpanel.sources import schemas
from marketpanel.sources.csv_exchange import read_csv
from marketpanel.sources.files import parquet_columns

_CSV_EXTENSIONS = (".csv", ".txt")
_JSON_EXTENSIONS = (".json", ".jsonl")


@dataclass(frozen=True)
class Locations:
    """The path of each input: a file, a folder or a glob pattern.

    Paths ending in `.csv` or `.txt` are read as CSV, `.json` or `.jsonl` as JSON Lines, and all
    others as Parquet. CSV paths for `bar_files` or `macro_files` are treated as raw downloads; see
    `read_downloads`. Overrides and quotas default to the standard ones if no path is given.
    """

    ticker_list: str
    price_bars: str
    bar_files: str
    instrument_profiles: str
    macro_files: str
    sector_overrides: str | None = None
    sector_quotas: str | None = None
    exchange_rates: str | None = None

    @classmethod
    def under(cls, folder: str) -> "Locations":
        """Return the default layout: `<folder>/<input>.parquet` for every input."""
        base_path = str(folder).rstrip("/")
        return cls(
            **{field.name: f"{base_path}/{field.name}.parquet" for field in fields(cls)}
        )


# Job input: either a folder with the default layout or explicit locations.
Data = str | Locations


class Inputs:
    """Typed input readers that fail fast with `InputError` if files or columns are missing.

    If `fetched_before` is set, feeds are read as of the start of that UTC day.
    """

    def __init__(
        self, spark: SparkSession, data: Data, fetched_before: date | None = None
    ):
        self.spark = spark
        self.fetched_before = fetched_before
        self._checked: set[str] = set()
        self.locations = data if isinstance(data, Locations) else Locations.under(data)

    def ticker_list(self) -> DataFrame:
        """Read the list of tickers to load, without normalizing it."""
        return self._read("ticker_list", schemas.TICKER_LIST)

    def price_bars(self) -> DataFrame:
        """Read all daily bars, including duplicates and revisions."""
        return self._read("price_bars", schemas.PRICE_BARS)

    def bar_files(self) -> DataFrame:
        """Read the per-ticker bar downloads as raw CSV text."""
        return self._read("bar_files", schemas.BAR_FILES)

    def instrument_profiles(self) -> DataFrame:
        """Read ticker metadata snapshots as JSON text, repartitioned for parallel parsing."""
        return repartition_if_small(
            self._read("instrument_profiles", schemas.INSTRUMENT_PROFILES)
        )

    def macro_files(self) -> DataFrame:
        """Read the macroeconomic series downloads as raw CSV text."""
        return self._read("macro_files", schemas.MACRO_FILES)

    def exchange_rates(self) -> DataFrame:
        """Read all delivered daily exchange rates, in dollars per unit of currency."""
        if self.locations.exchange_rates is None:
            raise InputError("exchange_rates is missing: it has no location")
        return self._read("exchange_rates", schemas.EXCHANGE_RATES)

    def sector_overrides(self) -> DataFrame:
        """Return the override rules that correct the feed's sectors."""
        if self.locations.sector_overrides is not None:
            return self._read("sector_overrides", schemas.SECTOR_OVERRIDES)
        rules = [
            (ticker, sector, priority)
            for priority, (sector, tickers) in enumerate(
                STANDARD_OVERRIDES.items(), start=1
            )
            for ticker in tickers.split()
        ]
        return literal_rows(self.spark, rules, schemas.SECTOR_OVERRIDES)

    def sector_quotas(self) -> DataFrame:
        """Return the universe quota for each market and sector."""
        if self.locations.sector_quotas is not None:
            return self._read("sector_quotas", schemas.SECTOR_QUOTAS)
        quotas = [
            (market, sector, quota)
            for market, quota_by_sector in STANDARD_QUOTAS.items()
            for sector, quota in quota_by_sector.items()
        ]
        return literal_rows(self.spark, quotas, schemas.SECTOR_QUOTAS)

    def check(self, *names: str) -> None:
        """Validate that the named inputs are readable, so a job fails fast rather than midway."""
        for name in names:
            getattr(self, name)()

    def _read(self, name: str, schema: str) -> DataFrame:
        df = self._read_whole(name, schema)
        if self.fetched_before and "fetched_at" in df.columns:
            return df.where(col("fetched_at") < utc_midnight(self.fetched_before))
        return df

    def _read_whole(self, name: str, schema: str) -> DataFrame:
        path = getattr(self.locations, name)
        try:
            if path.endswith(_CSV_EXTENSIONS):
                return self._read_csv(name, path, schema)
            if path.endswith(_JSON_EXTENSIONS):
                return self.spark.read.schema(schema).json(path, mode="FAILFAST")
            df = self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise InputError(
                    f"{name} is missing: there is nothing at {path}"
                ) from error
            raise
        self._check_columns(name, df)
        return df

    def _check_columns(self, name: str, df: DataFrame) -> None:
        """Raise `InputError` if the Parquet input is missing expected columns.

        With an explicit schema, Spark would silently read a missing column as nulls. Only the first
        and last files by name are checked, since a schema change shows up in one of them.
        """
        files = [] if name in self._checked else sorted(df.inputFiles())
        for file in {*files[:1], *files[-1:]}:
            actual_columns = {
                column.lower() for column in parquet_columns(self.spark, file)
            }
            if missing_columns := [
                column for column in df.columns if column not in actual_columns
            ]:
                raise InputError(
                    f"{name} at {file} lacks the columns {missing_columns}"
                )
        self._checked.add(name)

    def _read_csv(self, name: str, path: str, schema: str) -> DataFrame:
        match name:
            case "ticker_list":
                return read_ticker_csv(self.spark, path)
            case "bar_files":
                return read_downloads(self.spark, path, "ticker")
            case "macro_files":
                downloads_df = read_downloads(self.spark, path, "series_id")
                return downloads_df.withColumn("http_status", lit(200))
        return read_csv(self.spark, path, schema)


def read_ticker_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the `Ticker` column as strings from a CSV file with a header, ignoring other columns."""
    df = spark.read.csv(
        path, header=True, escape='"', inferSchema=False, enforceSchema=False
    )
    if "Ticker" not in df.columns:
        raise InputError(f"{path} has no Ticker column, only {df.columns}")
    return df.select(col("Ticker").alias("ticker"))


def read_downloads(spark: SparkSession, pattern: str, name_column: str) -> DataFrame:
    """Read one row per downloaded file, using its modification time as `fetched_at`.

    The ticker or series ID comes from a `<name_column>=<name>` partition folder if present,
    otherwise from the file name.
    """
    files_df = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    partition_value = nullif(
        regexp_extract("path", f"/{name_column}=([^/]+)/", 1), lit("")
    )
    name = coalesce(partition_value, regexp_extract("path", r"([^/]+)\.\w+$", 1))
    return files_df.select(
        xxhash64("path").alias("file_id"),
        name.alias(name_column),
        col("modificationTime").alias("fetched_at"),
        col("content").cast("string").alias("body"),
    )
