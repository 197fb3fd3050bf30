"""Model training and inference jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnotnull, row_number

from marketpanel.config import STANDARD_SCREEN, STUDY_PERIOD, Period, Screen
from marketpanel.operators.rows import literal_rows
from marketpanel.plans.analytics.signals import SIGNALS, month_end_signals
from marketpanel.plans.ingest import profiles
from marketpanel.plans.ingest.bars import get_current_bars, get_priced_bars
from marketpanel.plans.models import forecast, imputation, peers
from marketpanel.plans.models.forecast import ReturnModel
from marketpanel.plans.panel.corrected import with_point_in_time_profiles
from marketpanel.plans.universe.sectors import override_sectors
from marketpanel.plans.universe.selection import filter_selected, build_selected_load
from marketpanel.sources.inputs import Data, Inputs
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store

RETURN_MODEL = "models/returns"
UNIVERSE_MODEL = "models/universe_returns"
TEST_FORECASTS_TABLE = "walk_forward_forecasts"
IMPORTANCE_TABLE = "universe_model_importance"
RANKED_FORECASTS_TABLE = "universe_forecast"
SECTOR_PROPOSALS_TABLE = "sector_proposals"

FIRST_FORECAST_MONTH = date(2022, 12, 1)
TEST_YEARS = range(2019, 2026)


def return_forecast(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    first_month: date = FIRST_FORECAST_MONTH,
) -> DataFrame:
    """Train the return model on months before `first_month`, save it, and forecast the rest."""
    examples = forecast.read_examples(Inputs(spark, data))
    store = store or Store.scratch(spark)
    model = ReturnModel.fit(examples, before=first_month).stored(
        store.folder(RETURN_MODEL)
    )
    forecasts = model.predict(examples.where(col("month") >= first_month))
    return forecasts.select("ticker", "month", "n_train", "actual", "predicted")


def forecast_walk_forward(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    years: Sequence[int] = TEST_YEARS,
) -> DataFrame:
    """Run walk-forward validation with yearly retraining, then save and score the forecasts."""
    examples = forecast.read_examples(Inputs(spark, data))
    store = store or Store.scratch(spark)
    forecasts = forecast.forecast_by_year(examples.where(isnotnull("actual")), years)
    return forecast.score_by_year(
        store.replace(TEST_FORECASTS_TABLE, forecasts, "year")
    )


def universe_forecast(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Train on the selected assets' history, and rank them for the month after the period."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    load = build_selected_load(inputs, period, screen)
    priced_bars = get_priced_bars(
        filter_selected(inputs.price_bars(), load.instruments)
    )
    signals = month_end_signals(priced_bars, load.macro)
    snapshots = profiles.parse_snapshots(
        filter_selected(inputs.instrument_profiles(), load.instruments)
    )
    base_examples = forecast.with_target(signals).withColumnRenamed("last_date", "date")
    examples = materialize(with_point_in_time_profiles(base_examples, snapshots))

    last_month = period.months()[-1]
    model = ReturnModel.fit(
        examples, last_month, (*SIGNALS, "div_yield", "aum"), ["sector"]
    )
    model = model.stored(store.folder(UNIVERSE_MODEL))
    importances = literal_rows(
        spark, model.importances(), "input string, importance double"
    )
    store.replace(IMPORTANCE_TABLE, importances)

    # The unpartitioned window is safe: it has one row per selected asset, capped by the quotas.
    rank = row_number().over(Window.orderBy(desc("predicted"), "ticker"))
    forecasts = model.predict(examples.where(col("month") == last_month))
    ranked = forecasts.select(
        "ticker", "n_train", "predicted", rank.alias("forecast_rank")
    )
    return store.replace(RANKED_FORECASTS_TABLE, ranked)


def sector_imputation(
    spark: SparkSession, data: Data, *, store: Store | None = None
) -> DataFrame:
    """Predict unknown and held-out sectors, and save the former as proposed override rules."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    summary = profiles.business_summary().alias("summary")
    descriptions = profiles.get_latest_snapshots(
        profiles.parse_snapshots(inputs.instrument_profiles(), summary)
    )
    descriptions = descriptions.select("ticker", "sector", "summary")
    with_overrides = override_sectors(descriptions, inputs.sector_overrides())
    tickers = imputation.assign_roles(with_overrides, inputs.sector_quotas())
    predictions = materialize(imputation.predict_sectors(tickers))
    store.replace(SECTOR_PROPOSALS_TABLE, imputation.as_override_rules(predictions))
    return predictions


def asset_clusters(spark: SparkSession, data: Data) -> DataFrame:
    """Cluster tickers into peer groups by risk and liquidity, as an alternative to sectors."""
    return peers.assign_peer_groups(
        peers.peer_features(get_current_bars(Inputs(spark, data).price_bars()))
    )
