"""Data quality jobs for the panel load, source feeds and price histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from marketpanel.config import STUDY_PERIOD, US_INFLATION, Period
from marketpanel.operators.rows import repartition_for_sort, repartition_if_small
from marketpanel.plans.audit import deliveries, feeds, load, prices, repair
from marketpanel.plans.ingest import bars, macro
from marketpanel.plans.panel.load import (
    PANEL_TABLE,
    Load,
    build_price_rows,
    aggregate_ticker_months,
    compute_trading_stats,
)
from marketpanel.sources.inputs import Data, Inputs
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store

FEED_PANEL_TABLE = "feed_panel"
INSTRUMENTS_TABLE = "ticker_instruments"
REPAIRS_TABLE = "price_repairs"
INSTRUMENT_HISTORY_TABLE = "instrument_history"


def ingest_summary(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report a load's control totals: symbols listed, rows kept, and tickers by market."""
    inputs = Inputs(spark, data)
    return load.control_totals(
        inputs.ticker_list(), Load.read(inputs, period).usable_tickers()
    )


def audit_report(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD
) -> DataFrame:
    """Reconcile the stored panel with the ticker list in both directions and list unknown sectors.

    If the store has no panel, build one from the full feed, including unlisted tickers, write it
    to a separate table and audit that instead.
    """
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    if store.exists(PANEL_TABLE):
        return load.audit_stored_panel(inputs.ticker_list(), store)
    store.replace(
        FEED_PANEL_TABLE, Load.read(inputs, period, listed_only=False).panel()
    )
    return load.audit_stored_panel(inputs.ticker_list(), store, FEED_PANEL_TABLE)


def ticker_list_check(spark: SparkSession, data: Data) -> DataFrame:
    """Check the ticker list for duplicates, spelling variants and malformed symbols."""
    inputs = Inputs(spark, data)
    inputs.check("ticker_list")
    return load.list_entries(inputs.ticker_list())


def skipped_tickers(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report the skip reason for each listed symbol that is missing from the panel."""
    inputs = Inputs(spark, data)
    macro_table = macro.build_macro_table(inputs.macro_files())
    trading_stats = compute_trading_stats(
        aggregate_ticker_months(build_price_rows(inputs.price_bars(), period)),
        macro_table,
    )
    return load.skip_reasons(
        inputs.ticker_list(), trading_stats, inputs.instrument_profiles()
    )


def macro_fill_audit(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count each ticker's matched, forward-filled and backward-filled macro values."""
    panel_load = Load.read(Inputs(spark, data), period)
    filled = panel_load.filled(panel_load.plan()).where(isnotnull(US_INFLATION.column))
    return load.fill_sources(filled, panel_load.macro)


def macro_file_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report the validation status and coverage of each macro download."""
    return feeds.summarize_macro_files(
        macro.parse_files(repartition_if_small(Inputs(spark, data).macro_files()))
    )


def macro_revisions(spark: SparkSession, data: Data) -> DataFrame:
    """Find the macro observations that were revised between downloads."""
    return feeds.find_revised_observations(
        macro.parse_files(repartition_if_small(Inputs(spark, data).macro_files()))
    )


def profile_key_coverage(spark: SparkSession, data: Data) -> DataFrame:
    """Report profile key coverage per year to detect schema drift masked by default values."""
    return feeds.key_coverage(Inputs(spark, data).instrument_profiles())


def bar_validation(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Store valid bars, quarantine invalid ones, and list each delivery's rule violations."""
    return deliveries.validate_bars(
        Inputs(spark, data).price_bars(), store or Store.scratch(spark)
    )


def date_shift_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Count the bars that the panel misdates by using their UTC date."""
    return deliveries.count_date_shifts(Inputs(spark, data).price_bars())


def bar_revisions(spark: SparkSession, data: Data) -> DataFrame:
    """List every revision the feed made to a previously delivered bar."""
    return deliveries.find_revisions(Inputs(spark, data).price_bars())


def volume_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the distribution of daily volume per exchange and year."""
    return deliveries.volume_percentiles(Inputs(spark, data).price_bars())


def active_ticker_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate how many tickers traded per exchange in each month, each year and overall."""
    return deliveries.estimate_active_tickers(Inputs(spark, data).price_bars())


def history_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Find gaps in each ticker's price history so they can be backfilled."""
    return prices.find_gaps(bars.get_current_closes(Inputs(spark, data).price_bars()))


def stale_price_runs(spark: SparkSession, data: Data) -> DataFrame:
    """Find runs of unchanged prices, which suggest a trading suspension or a stale feed."""
    return prices.find_stale_runs(
        bars.get_priced_bars(Inputs(spark, data).price_bars())
    )


def price_spikes(spark: SparkSession, data: Data) -> DataFrame:
    """Flag closes far from their rolling median, such as prices in pounds instead of pence."""
    return prices.detect_spikes(
        bars.get_current_closes(Inputs(spark, data).price_bars())
    )


def symbol_alias_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Group symbols that refer to the same instrument across ticker changes."""
    return prices.find_alias_groups(_materialize_daily_bars(Inputs(spark, data)))


def instrument_history(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Store each instrument's repaired history, the ticker-to-instrument mapping and a repair log.

    Renamed symbols are merged, closes in the wrong unit are corrected and other spikes are dropped.
    """
    daily_bars = _materialize_daily_bars(Inputs(spark, data))
    store = store or Store.scratch(spark)
    ticker_instruments = repair.instruments(
        daily_bars, prices.find_alias_groups(daily_bars)
    )
    ticker_instruments = store.replace(INSTRUMENTS_TABLE, ticker_instruments)
    spikes = prices.detect_spikes(
        repartition_for_sort(daily_bars, "ticker").where(isnotnull("close"))
    )
    repair_log = store.replace(REPAIRS_TABLE, repair.build_repair_log(spikes))
    return store.replace(
        INSTRUMENT_HISTORY_TABLE,
        repair.build_repaired_history(daily_bars, ticker_instruments, repair_log),
    )


def _materialize_daily_bars(inputs: Inputs) -> DataFrame:
    return materialize(
        bars.get_current_bars(inputs.price_bars(), by_month=True).drop("fetched_at")
    )
