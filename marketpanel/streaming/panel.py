"""Streaming enrichment of price bars, with exactly-once appends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from marketpanel.config import MACRO_COLUMNS
from marketpanel.functions.dates import to_exchange_date
from marketpanel.functions.numbers import finite_or_null
from marketpanel.operators.asof import join_as_of
from marketpanel.plans.ingest.bars import repartition_by_ticker_month
from marketpanel.plans.ingest.macro import build_macro_table
from marketpanel.plans.ingest.profiles import get_current_profiles
from marketpanel.plans.universe.sectors import override_sectors
from marketpanel.sources import schemas
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store
from marketpanel.streaming.arrivals import Consumer

ENRICHED_TABLE = "enriched_bars"
UNMATCHED_TABLE = "unmatched_bars"

_DELIVERY_KEY = ("ticker", "ts", "fetched_at")


def panel_consumer(store: Store, inputs: Inputs, since: date) -> Consumer:
    """Build a consumer that appends enriched bars and quarantines unmatched ones.

    A bar is unmatched if its ticker is unlisted or has no usable profile. Each batch is written to
    its own partition, which is overwritten on replay.
    """
    instruments = materialize(_read_listed_instruments(inputs))
    macro = materialize(build_macro_table(inputs.macro_files()))

    def on_batch(bars: DataFrame, batch_id: int) -> None:
        dated = bars.withColumns(
            {"date": to_exchange_date(), "batch": lit(batch_id).cast("bigint")}
        )
        joined = dated.where(col("date") >= since).join(instruments, "ticker", "left")
        reason = when(isnull("usable"), "unlisted").when(
            ~col("usable"), "no_usable_profile"
        )
        unmatched = joined.select(*bars.columns, reason.alias("reason"), "batch")
        unmatched = unmatched.where(isnotnull("reason"))
        store.replace_partitions(UNMATCHED_TABLE, unmatched, "batch", [batch_id])

        new_bars = _deduplicate_batch(
            store, dated.where(col("date") >= since), batch_id
        )
        with_profiles = new_bars.join(instruments.where("usable"), "ticker")
        enriched = join_as_of(with_profiles, macro, MACRO_COLUMNS).select(
            *_DELIVERY_KEY,
            "date",
            "sector",
            finite_or_null(col("close")).alias("adj_close"),
            "volume",
            "div_yield",
            "aum",
            *MACRO_COLUMNS,
            "batch",
        )
        store.replace_partitions(ENRICHED_TABLE, enriched, "batch", [batch_id])

    return Consumer(store, ENRICHED_TABLE, schemas.PRICE_BARS, on_batch)


def _read_listed_instruments(inputs: Inputs) -> DataFrame:
    """Return every listed ticker with its `usable` profile, if any, after sector overrides."""
    profiles = get_current_profiles(inputs.instrument_profiles())
    corrected = override_sectors(profiles, inputs.sector_overrides())
    listed = inputs.ticker_list().distinct().join(corrected, "ticker", "left")
    return listed.withColumn("usable", isnotnull("fetched_at")).drop("fetched_at")


def _deduplicate_batch(store: Store, bars: DataFrame, batch_id: int) -> DataFrame:
    """Deduplicate a batch and drop the records already stored by earlier batches.

    Duplicates share the same `fetched_at`, so only files in the batch's range of it are scanned.
    """
    deduplicated = repartition_by_ticker_month(bars).distinct().drop("utc_month")
    if not store.exists(ENRICHED_TABLE):
        return deduplicated
    fetched_at = col("fetched_at")
    bounds = bars.agg(
        unix_micros(F.min(fetched_at)), unix_micros(F.max(fetched_at))
    ).first()
    min_ts, max_ts = (timestamp_micros(lit(micros).cast("bigint")) for micros in bounds)
    existing = store.read(ENRICHED_TABLE, without=[batch_id]).where(
        fetched_at.between(min_ts, max_ts)
    )
    if existing.isEmpty():
        return deduplicated
    # Use a sort-merge join: the keys are small on disk, but there may be too many to broadcast.
    return deduplicated.join(existing.hint("merge"), list(_DELIVERY_KEY), "left_anti")
