"""Streaming updates to the selected universe from incoming profiles."""

from pyspark.sql import DataFrame

from marketpanel.config import Period, Screen
from marketpanel.plans.ingest.macro import build_macro_table
from marketpanel.plans.ingest.profiles import get_latest_snapshots, parse_snapshots
from marketpanel.plans.panel.load import (
    filter_listed,
    build_price_rows,
    aggregate_ticker_months,
    compute_trading_stats,
)
from marketpanel.plans.universe.sectors import override_sectors
from marketpanel.plans.universe.selection import Quotas, select_assets
from marketpanel.sources import schemas
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store
from marketpanel.streaming.arrivals import Consumer

UNIVERSE_TABLE = "live_universe"
PROFILE_STATE_TABLE = "live_profiles"


def universe_consumer(
    store: Store, inputs: Inputs, period: Period, screen: Screen
) -> Consumer:
    """Build a consumer that stores each ticker's latest usable profile and reselects the universe.

    Selection runs after every batch. Trading history and liquidity do not depend on profiles, so
    the bars are read only once.
    """
    macro = build_macro_table(inputs.macro_files())
    ticker_months = aggregate_ticker_months(
        build_price_rows(inputs.price_bars(), period)
    )
    trading_stats = compute_trading_stats(ticker_months, macro).where("has_macro")
    trading_stats = materialize(filter_listed(trading_stats, inputs.ticker_list()))
    overrides = inputs.sector_overrides()
    quotas = Quotas(inputs.sector_quotas())

    def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return get_latest_snapshots(existing.unionByName(updates))

    def on_batch(profiles: DataFrame, batch_id: int) -> None:
        latest = store.merge(
            PROFILE_STATE_TABLE, parse_snapshots(profiles), merge_latest
        )
        assets = override_sectors(trading_stats.join(latest, "ticker"), overrides)
        store.replace(UNIVERSE_TABLE, select_assets(assets, quotas, screen))

    return Consumer(store, UNIVERSE_TABLE, schemas.INSTRUMENT_PROFILES, on_batch)
