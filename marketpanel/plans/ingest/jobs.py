"""Jobs that each ingest one raw feed into a typed table.

Jobs that write tables take an optional `store`, which defaults to scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.rows import repartition_if_small
from marketpanel.plans.ingest import bar_files, bars, macro, profiles, rates
from marketpanel.sources.inputs import Data, Inputs
from marketpanel.sources.store import Store

REJECTED_PROFILES_TABLE = "rejected_profiles"
PROFILE_HISTORY_TABLE = "profile_history"
DAILY_RATES_TABLE = "daily_exchange_rates"
REJECTED_RATES_TABLE = "rejected_exchange_rates"


def daily_bars(spark: SparkSession, data: Data) -> DataFrame:
    """Deduplicate repeated and revised bars, keeping the latest per ticker and exchange date."""
    return bars.get_current_bars(Inputs(spark, data).price_bars())


def bar_files_stack(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Combine per-symbol CSV downloads into one table of bars and quarantine invalid lines."""
    parsed = bar_files.parse_lines(Inputs(spark, data).bar_files())
    bar_files.quarantine_bad_lines(parsed, store or Store.scratch(spark))
    return bar_files.filter_valid_lines(parsed).select(*bar_files.STACK_COLUMNS)


def downloaded_price_bars(spark: SparkSession, data: Data) -> DataFrame:
    """Convert per-symbol CSV downloads to price bars that the other jobs can use as input."""
    return bar_files.as_price_bars(
        bar_files.parse_lines(Inputs(spark, data).bar_files())
    )


def bars_upsert(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Upsert CSV downloads into the bar table, initializing it from the feed if it is missing."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    if not store.exists(bar_files.BARS_TABLE):
        initial_bars = bars.get_latest_versions_for_write(
            bars.normalize_bars(inputs.price_bars())
        )
        bar_files.store_bars(initial_bars, store)
    return bar_files.merge_downloads(inputs.bar_files(), store)


def profile_fields(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Return each ticker's current sector, yield and size, and quarantine invalid profiles."""
    raw_profiles = Inputs(spark, data).instrument_profiles()
    store = store or Store.scratch(spark)
    store.replace(REJECTED_PROFILES_TABLE, profiles.get_rejected_profiles(raw_profiles))
    return profiles.get_current_profiles(raw_profiles)


def profile_history(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each ticker's sector, yield and size."""
    raw_profiles = Inputs(spark, data).instrument_profiles()
    store = store or Store.scratch(spark)
    return store.replace(
        PROFILE_HISTORY_TABLE, profiles.build_profile_versions(raw_profiles)
    )


def macro_observations(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Parse all macro downloads into one long-format table and quarantine rejected files."""
    parsed = macro.parse_files(repartition_if_small(Inputs(spark, data).macro_files()))
    (store or Store.scratch(spark)).replace(
        macro.REJECTED_TABLE, macro.get_rejected_files(parsed)
    )
    return macro.explode_observations(parsed).drop("fetched_at")


def macro_table(spark: SparkSession, data: Data) -> DataFrame:
    """Pivot the two required macro series into a table sorted by date, with the UK index lagged."""
    return macro.build_macro_table(Inputs(spark, data).macro_files()).orderBy("date")


def macro_monthly(spark: SparkSession, data: Data) -> DataFrame:
    """Resample all macro series to a common monthly grid, regardless of source frequency."""
    current_files = macro.find_current_files(Inputs(spark, data).macro_files())
    return macro.build_monthly_grid(macro.extract_series_values(current_files))


def daily_exchange_rates(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Store one dollar rate per currency and calendar day, and quarantine invalid records."""
    raw_rates = Inputs(spark, data).exchange_rates()
    store = store or Store.scratch(spark)
    store.replace(REJECTED_RATES_TABLE, rates.get_rejected_rates(raw_rates))
    return store.replace(DAILY_RATES_TABLE, rates.forward_fill_rates(raw_rates))
