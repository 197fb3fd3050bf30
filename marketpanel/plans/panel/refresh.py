"""Incrementally refresh the stored panel, one delivery at a time.

A late-arriving bar changes the macro values filled into its ticker's other rows, and can restore a
previously dropped ticker. Every delivery is therefore retained, along with its day bitmasks. The
fill plan is built from the bitmasks without rereading prices and hashed into one digest per month.
Only month partitions whose digest has changed are rewritten, which also picks up new profiles,
list entries and macro values.

Every step is idempotent and the delivery is marked as applied last, so an interrupted refresh can
be resumed by rerunning it.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    size,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from marketpanel.config import MACRO_COLUMNS, Period
from marketpanel.functions.dates import in_months, month_start
from marketpanel.operators.asof import broadcast_calendar
from marketpanel.plans.ingest.macro import build_macro_table
from marketpanel.plans.panel.load import (
    Load,
    bars_in_period,
    build_fill_plan,
    finalize_panel,
    build_price_rows,
    read_instruments,
    aggregate_ticker_months,
)
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.scratch import materialize, release
from marketpanel.sources.store import Store

LIVE_PANEL_TABLE = "live_panel"
DELIVERED_ROWS_TABLE = "delivered_rows"
DELIVERED_DAYS_TABLE = "delivered_days"


@dataclass
class _Ledger:
    """Persisted refresh state: the applied deliveries and the digest of each stored month.

    A month's digest is None while it is being rewritten. For deliveries split from a landing
    table, the ledger also records the exclusive upper bound of `fetched_at` in epoch microseconds
    and a checksum of the rows at merge time.
    """

    applied: list[str] = field(default_factory=list)
    digests: dict[str, int | None] = field(default_factory=dict)
    range_ends: list[int] = field(default_factory=list)
    checksums: dict[str, str | None] = field(default_factory=dict)

    FILE = f"{LIVE_PANEL_TABLE}/deliveries.json"

    @classmethod
    def read(cls, store: Store) -> "_Ledger":
        return cls(**(store.files.read_json(store.folder(cls.FILE)) or {}))

    def write(self, store: Store) -> None:
        store.files.write_json(store.folder(self.FILE), asdict(self))


def applied_deliveries(store: Store) -> list[str]:
    """Return the names of the applied deliveries, in merge order."""
    return _Ledger.read(store).applied


def read_live_panel(store: Store) -> DataFrame:
    """Read the panel built from all deliveries merged so far."""
    return store.read(LIVE_PANEL_TABLE).drop("month")


def merge_landed_bars(
    store: Store, inputs: Inputs, period: Period, cutoffs: Sequence[date]
) -> None:
    """Sync the live panel with a landing table containing all bars received so far.

    Deliveries are contiguous `fetched_at` ranges. Their bounds are immutable once recorded, so a
    cutoff only splits bars that have not been merged yet. A delivery is reprocessed if its rows
    change, e.g. when a bar lands long after it was fetched or the period is extended.
    """
    bars = inputs.price_bars()
    fetched_at = col("fetched_at")
    instruments = materialize(read_instruments(inputs))
    full_load = Load(
        build_price_rows(bars, period),
        instruments,
        build_macro_table(inputs.macro_files()),
    )
    range_ends = _extend_ranges(store, bars, cutoffs)
    checksums = _range_checksums(bars_in_period(bars, period), range_ends)

    initial_ledger = _Ledger.read(store)
    end_timestamps = [timestamp_micros(lit(end)) for end in range_ends]
    for index, (lower, upper) in enumerate(pairwise([None, *end_timestamps])):
        in_range = (fetched_at < upper) & (
            True if lower is None else fetched_at >= lower
        )
        delivery_load = replace(
            full_load, prices=build_price_rows(bars.where(in_range), period)
        )
        merge_delivery(store, f"fetched_{index}", delivery_load, checksums.get(index))
    if _Ledger.read(store) == initial_ledger:
        _update_months(store, full_load)


def merge_delivery(
    store: Store, delivery: str, load: Load, checksum: str | None = None
) -> list[date]:
    """Merge the price rows of `load` as the named delivery and return the rewritten months.

    This is a no-op if the delivery was already applied with the same `checksum`. If the checksum
    differs, the delivery is replaced.
    """
    ledger = _Ledger.read(store)
    if delivery in ledger.applied:
        if ledger.checksums.get(delivery) == checksum:
            return []
        ledger.applied.remove(delivery)
        ledger.write(store)

    _store_delivery(store, delivery, load.prices)
    months = _update_months(store, load)
    ledger = _Ledger.read(store)
    ledger.applied.append(delivery)
    ledger.checksums[delivery] = checksum
    ledger.write(store)
    return months


def _extend_ranges(store: Store, bars: DataFrame, cutoffs: Sequence[date]) -> list[int]:
    """Record new ranges up to the latest bar before any is written, and return all range ends."""
    ledger = _Ledger.read(store)
    upper_bound = (bars.agg(unix_micros(F.max("fetched_at"))).first()[0] or 0) + 1
    cutoff_micros = {
        (cutoff - date(1970, 1, 1)) // timedelta(microseconds=1) for cutoff in cutoffs
    }
    watermark = max(ledger.range_ends, default=-float("inf"))
    ledger.range_ends += sorted(
        end for end in {*cutoff_micros, upper_bound} if watermark < end <= upper_bound
    )
    ledger.write(store)
    return ledger.range_ends


def _range_checksums(bars: DataFrame, ends: list[int]) -> dict[int, str]:
    """Return a checksum (row count and hash sum) for each non-empty range, keyed by its index."""
    fetch_stats = bars.groupBy("fetched_at").agg(
        count("*").alias("n_rows"), F.sum(F.hash(*bars.columns)).alias("hashes")
    )
    range_index = size(
        F.filter(lit(ends), lambda end: end <= unix_micros("fetched_at"))
    )
    checksum = concat_ws(":", F.sum("n_rows"), F.sum("hashes"))
    return dict(
        fetch_stats.groupBy(range_index.alias("number")).agg(checksum).collect()
    )


def _update_months(store: Store, load: Load) -> list[date]:
    """Rewrite the month partitions whose stored deliveries, profiles or macro values changed."""
    masks = store.read(DELIVERED_DAYS_TABLE).groupBy("ticker", "month")
    totals = (F.sum(name).alias(name) for name in ("n_rows", "hashes"))
    masks = masks.agg(bit_or("days").alias("days"), *totals)
    plan = materialize(build_fill_plan(masks, load.instruments, load.macro))
    ledger = _Ledger.read(store)
    digests = _month_digests(plan, load.macro)
    changed_months = sorted(
        {month for month, _ in digests.items() ^ ledger.digests.items()}
    )

    months = [date.fromisoformat(month) for month in changed_months]
    replace(ledger, digests=ledger.digests | dict.fromkeys(changed_months)).write(store)
    _rewrite_months(store, months, plan, load)
    replace(ledger, digests=digests).write(store)
    release(plan)
    return months


def _store_delivery(store: Store, delivery: str, prices: DataFrame) -> None:
    delivery_col = lit(delivery).alias("delivery")
    # Sort by month so that reads filtered to a few months can skip most of the file.
    sorted_prices = prices.sortWithinPartitions(month_start(), "ticker", "date").select(
        "*", delivery_col
    )
    store.replace_partitions(
        DELIVERED_ROWS_TABLE, sorted_prices, "delivery", [delivery]
    )
    stored_prices = store.read(DELIVERED_ROWS_TABLE).where(col("delivery") == delivery)
    hash_sum = F.sum(F.hash("date", "adj_close", "volume")).alias("hashes")
    masks = aggregate_ticker_months(stored_prices, hash_sum).select(
        "ticker", "month", "days", "n_rows", "hashes", delivery_col
    )
    store.replace_partitions(DELIVERED_DAYS_TABLE, masks, "delivery", [delivery])


def _month_digests(plan: DataFrame, macro: DataFrame) -> dict[str, int]:
    """Return a hash of all inputs to each month's panel rows, for change detection."""
    for column in MACRO_COLUMNS:
        fallbacks = macro.select(col("date").alias(f"{column}_fallback"), column)
        plan = plan.join(broadcast_calendar(fallbacks), f"{column}_fallback", "left")

    def hash_by_month(df: DataFrame) -> DataFrame:
        # xxhash64 skips nulls, so also hash each column's null indicator.
        columns = sorted(df.columns)
        return df.groupBy("month").agg(
            bit_xor(xxhash64(*columns, *map(isnull, columns)))
        )

    hashes = hash_by_month(plan).join(
        hash_by_month(macro.withColumn("month", month_start())), "month", "left"
    )
    return {
        str(month): plan_hash ^ (macro_hash or 0)
        for month, plan_hash, macro_hash in hashes.collect()
    }


def _rewrite_months(
    store: Store, months: list[date], plan: DataFrame, load: Load
) -> None:
    prices = (
        store.read(DELIVERED_ROWS_TABLE)
        .drop("delivery")
        .where(in_months("date", months))
    )
    plan = plan.where(in_months("month", months))
    panel = finalize_panel(
        replace(load, prices=prices).filled_in_month_order(plan), "month"
    )
    store.replace_partitions(LIVE_PANEL_TABLE, panel, "month", months)
