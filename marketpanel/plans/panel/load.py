"""The standard panel load.

Known quirks are preserved because the universe is defined on this output: duplicate and revised
bars are all retained, bars use their UTC date, and macro values are joined on the exact date and
then forward-filled within each ticker, with backward fill as a fallback. The `corrected` module
builds panels without these quirks.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bool_or, col, count, isnotnull, try_divide

from marketpanel.config import MACRO_COLUMNS, US_INFLATION, Period
from marketpanel.errors import InputError
from marketpanel.functions.dates import (
    to_exchange_date,
    month_start,
    to_utc_date,
    utc_midnight,
    in_period,
)
from marketpanel.functions.numbers import finite_or_null
from marketpanel.operators import fills
from marketpanel.operators.joins import shuffle_if_large
from marketpanel.operators.rows import repartition_if_small
from marketpanel.plans.ingest.macro import build_macro_table
from marketpanel.plans.ingest.profiles import get_current_profiles
from marketpanel.sources.csv_exchange import export_csv
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.schemas import PANEL_COLUMNS
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store

PANEL_TABLE = "panel"
PANEL_CSV = "panel_csv"
PANEL_ORDER = ("ticker", "date")


def bars_in_period(bars: DataFrame, period: Period) -> DataFrame:
    """Return the bars whose exchange date falls within the period."""

    def within_utc_bounds(margin_days: int) -> Column:
        margin = timedelta(margin_days)
        start_ts = utc_midnight(period.start - margin)
        end_ts = utc_midnight(period.end + margin)
        return col("ts").between(start_ts, end_ts)

    # UTC offsets are under a day, so the outer bounds, which are pushed down to the file scan, drop
    # no matching bars. Only bars outside the inner bounds need their exchange date computed.
    return bars.where(
        within_utc_bounds(1)
        & (within_utc_bounds(-1) | in_period(to_exchange_date(), period))
    )


def build_price_rows(bars: DataFrame, period: Period) -> DataFrame:
    """Filter bars to the period and map them to the panel's price columns."""
    return bars_in_period(bars, period).select(
        to_utc_date("ts").alias("date"),
        "ticker",
        finite_or_null(col("close")).alias("adj_close"),
        "volume",
    )


def filter_listed(df: DataFrame, ticker_list: DataFrame) -> DataFrame:
    """Return the rows whose ticker is in `ticker_list`."""
    return df.join(ticker_list, "ticker", "left_semi")


def read_instruments(inputs: Inputs, listed_only: bool = True) -> DataFrame:
    """Read the current sector, yield and AUM of every ticker eligible for loading."""
    instruments = get_current_profiles(inputs.instrument_profiles()).drop("fetched_at")
    return (
        filter_listed(instruments, inputs.ticker_list()) if listed_only else instruments
    )


def aggregate_ticker_months(prices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute a day bitmask, counts, total volume and `extra_aggs` per ticker and month."""
    return prices.groupBy("ticker", month_start().alias("month")).agg(
        fills.day_mask().alias("days"),
        count("*").alias("n_rows"),
        count("volume").alias("n_volumes"),
        F.sum(col("volume").cast("double")).alias("total_volume"),
        *extra_aggs,
    )


def compute_trading_stats(ticker_months: DataFrame, macro: DataFrame) -> DataFrame:
    """Compute each ticker's history and liquidity stats, and whether it passes the macro filter.

    Filling propagates a single match to all of a ticker's rows, so the filter keeps or drops entire
    tickers. Per-ticker stats therefore need only `aggregate_ticker_months`, not the full panel.
    """
    ticker_months = fills.match_days(ticker_months, macro, [US_INFLATION.column])
    return ticker_months.groupBy("ticker").agg(
        F.sum("n_rows").alias("n_days"),
        F.sum(bit_count("days")).alias("n_dates"),
        F.min(fills.first_day(col("days"))).alias("first_date"),
        F.max(fills.last_day(col("days"))).alias("last_date"),
        try_divide(F.sum("total_volume"), F.sum("n_volumes")).alias("avg_volume"),
        bool_or(col(f"{US_INFLATION.column}_days") > 0).alias("has_macro"),
    )


def build_fill_plan(
    ticker_months: DataFrame,
    instruments: DataFrame,
    macro: DataFrame,
    backward_fill: bool = True,
) -> DataFrame:
    """Build a lookup of profile fields and macro fill sources per ticker and month."""
    matched = fills.match_days(ticker_months, macro, MACRO_COLUMNS)
    plan = fills.plan_fills(matched, ["ticker"], MACRO_COLUMNS, backward_fill)
    return plan.join(instruments, "ticker")


def finalize_panel(filled: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop rows with a null inflation expectation, and select the panel columns and `extra_cols`."""
    return filled.where(isnotnull(US_INFLATION.column)).select(
        *PANEL_COLUMNS, *extra_cols
    )


@dataclass(frozen=True)
class Load:
    """The three input DataFrames of a panel, with optional precomputed ticker-month aggregates."""

    prices: DataFrame
    instruments: DataFrame
    macro: DataFrame
    known_months: DataFrame | None = None

    @classmethod
    def read(
        cls, inputs: Inputs, period: Period | None = None, listed_only: bool = True
    ) -> "Load":
        """Prepare a load, by default up to today. Fails if an input or a series is missing."""
        return cls(
            build_price_rows(inputs.price_bars(), period or Period()),
            read_instruments(inputs, listed_only),
            build_macro_table(inputs.macro_files()),
        )

    def months(self) -> DataFrame:
        """Return the ticker-month aggregates, reusing `known_months` if set."""
        return (
            aggregate_ticker_months(self.prices)
            if self.known_months is None
            else self.known_months
        )

    def plan(self, backward_fill: bool = True) -> DataFrame:
        """Build the fill plan for the tickers that have both bars and a valid profile."""
        ticker_months = self.months().select("ticker", "month", "days")
        return materialize(
            build_fill_plan(
                ticker_months, self.instruments, self.macro, backward_fill
            ).drop("days")
        )

    def filled(self, plan: DataFrame) -> DataFrame:
        """Return the price rows enriched with profile and macro values, before the macro filter."""
        prices = repartition_if_small(self.prices, "ticker", month_start())
        plan = shuffle_if_large(plan)
        return fills.apply_fills(prices, plan, self.macro, ["ticker"], MACRO_COLUMNS)

    def filled_in_month_order(self, plan: DataFrame) -> DataFrame:
        """Return the rows of `filled`, laid out for writing to a table partitioned by `month`."""
        return fills.apply_fills(
            self.prices,
            plan,
            self.macro,
            ["ticker"],
            MACRO_COLUMNS,
            in_month_order=True,
        )

    def panel(self) -> DataFrame:
        """Build the final panel."""
        return finalize_panel(self.filled(self.plan()))

    def usable_tickers(self) -> DataFrame:
        """Inner-join each ticker's trading stats and profile, before the macro filter."""
        return compute_trading_stats(self.months(), self.macro).join(
            self.instruments, "ticker"
        )

    def panel_tickers(self) -> DataFrame:
        """Return the profile and trading stats of each ticker in the final panel."""
        return self.usable_tickers().where("has_macro").drop("has_macro")


def store_panel(load: Load, store: Store) -> DataFrame:
    """Overwrite the stored panel. If no ticker is usable, raise `InputError` before writing."""
    plan = load.plan()
    if plan.isEmpty():
        raise InputError("no ticker has both bars in the period and a usable profile")
    return store.replace(PANEL_TABLE, finalize_panel(load.filled(plan)))


def export_panel(store: Store, output_dir: str | None = None) -> None:
    """Overwrite the CSV export of the stored panel, sorted by ticker and date."""
    export_csv(
        store.read(PANEL_TABLE), output_dir or store.folder(PANEL_CSV), PANEL_ORDER
    )
