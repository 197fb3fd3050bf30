"""Jobs that compute weights for each month's universe and backtest the resulting portfolio."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, coalesce, col, lit

from marketpanel.config import (
    BENCHMARK_TICKER,
    MONTHLY_SCREEN,
    STUDY_PERIOD,
    Period,
    Screen,
)
from marketpanel.plans.analytics import returns
from marketpanel.plans.audit.prices import remove_spikes
from marketpanel.plans.ingest.bars import get_current_closes
from marketpanel.plans.ingest.rates import dollar_close, get_gbp_quotes
from marketpanel.plans.models.forecast import read_examples, forecast_by_year
from marketpanel.plans.portfolio import backtest, dollars, valuation, weights
from marketpanel.plans.universe.monthly import (
    monthly_candidates,
    select_monthly,
    store_by_month,
)
from marketpanel.plans.universe.screening import passes_screen
from marketpanel.plans.universe.selection import Quotas, asset_order, filter_selected
from marketpanel.sources.inputs import Data, Inputs
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store

MIN_VARIANCE_TABLE = "min_variance_weights"
RISK_PARITY_TABLE = "risk_parity_weights"
DOLLAR_UNIVERSE_TABLE = "universe_in_dollars"
HOLDINGS_TABLE = "holdings"
TRADES_TABLE = "trades"


def portfolio_returns(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
) -> DataFrame:
    """Compute the return, turnover and cumulative growth of the equal-weighted monthly universe."""
    selection, closes = _load_selection_and_closes(Inputs(spark, data), period, screen)
    positions = backtest.compute_positions(
        backtest.equal_weights(selection), returns.compute_monthly_returns(closes)
    )
    return backtest.compute_performance(positions)


def capped_size_weights(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
) -> DataFrame:
    """Weight each month's universe by size, subject to a per-asset cap."""
    return weights.compute_capped_size_weights(
        select_monthly(Inputs(spark, data), period, screen)
    )


def min_variance_weights(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
) -> DataFrame:
    """Compute and store each month's long-only minimum-variance weights."""
    selection, closes = _load_selection_and_closes(Inputs(spark, data), period, screen)
    targets = weights.optimise_weights(
        selection, returns.compute_daily_returns(closes), weights.least_variance
    )
    store = store or Store.scratch(spark)
    return store_by_month(
        store, MIN_VARIANCE_TABLE, weights.zero_small_weights(targets), period.months()
    )


def risk_parity_weights(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
) -> DataFrame:
    """Compute and store each month's risk parity (equal risk contribution) weights."""
    selection, closes = _load_selection_and_closes(Inputs(spark, data), period, screen)
    targets = weights.optimise_weights(
        selection, returns.compute_daily_returns(closes), weights.equal_risk
    )
    store = store or Store.scratch(spark)
    return store_by_month(store, RISK_PARITY_TABLE, targets, period.months())


def forecast_portfolio(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
    risk_aversion: float = weights.RISK_AVERSION,
) -> DataFrame:
    """Build a monthly mean-variance portfolio from forecasts and store its holdings and trades.

    Each year's forecasts come from a model trained on earlier data, so the portfolio starts in the
    first year with training history. Missing forecasts are imputed with the month's mean forecast.
    Returns the holdings with their realised next-month returns.
    """
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    months = period.months()
    selection, closes = _load_selection_and_closes(inputs, period, screen)
    closes = materialize(closes)
    forecasts = forecast_by_year(
        read_examples(inputs), range(period.start.year, period.end.year + 1)
    )
    mean_forecast = avg("predicted").over(Window.partitionBy("month"))
    expected_returns = selection.join(forecasts, ["month", "ticker"], "left").select(
        "month", "ticker", coalesce("predicted", mean_forecast).alias("predicted")
    )
    expected_returns = materialize(expected_returns.dropna())

    rule = partial(weights.return_against_risk, risk_aversion=risk_aversion)
    targets = weights.optimise_weights(
        expected_returns, returns.compute_daily_returns(closes), rule
    )
    positive_targets = targets.where(col("weight") > 0).join(
        expected_returns, ["month", "ticker"]
    )
    positions = backtest.compute_positions(
        positive_targets, returns.compute_monthly_returns(closes)
    )
    store_by_month(store, TRADES_TABLE, backtest.compute_trades(positions), months)
    holdings = positions.drop("drifted").withColumnRenamed("ret", "actual")
    return store_by_month(store, HOLDINGS_TABLE, holdings, months)


def universe_in_dollars(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
) -> DataFrame:
    """Store each month's universe and weights, with sizes, thresholds and prices in USD."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    gbp_quotes = get_gbp_quotes(inputs.exchange_rates())
    candidates = dollars.convert_to_dollars(
        monthly_candidates(inputs, period), gbp_quotes
    )
    selection = dollars.select_and_weight(
        candidates, Quotas(inputs.sector_quotas()), screen
    )
    closes = returns.aggregate_month_ends(
        get_current_closes(filter_selected(inputs.price_bars(), selection))
    )
    universe = selection.join(closes, ["month", "ticker"], "left").select(
        *("month", "ticker", "market", "sector"),
        col("aum").alias("aum_usd"),
        dollar_close("rate").alias("close_usd"),
        *("sector_rank", "weight"),
    )
    return store_by_month(store, DOLLAR_UNIVERSE_TABLE, universe, period.months())


def return_attribution(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
) -> DataFrame:
    """Attribute the USD universe's excess return to sector allocation and asset selection."""
    inputs = Inputs(spark, data)
    gbp_quotes = get_gbp_quotes(inputs.exchange_rates())
    candidates = materialize(
        dollars.convert_to_dollars(monthly_candidates(inputs, period), gbp_quotes)
    )
    selection = dollars.select_and_weight(
        candidates, Quotas(inputs.sector_quotas()), screen
    )
    monthly_returns = returns.compute_monthly_returns(
        get_current_closes(inputs.price_bars(), by_month=True)
    )
    return dollars.compute_attribution(
        candidates, selection, monthly_returns, gbp_quotes
    )


def strategy_backtest(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
    benchmark: str = BENCHMARK_TICKER,
) -> DataFrame:
    """Compute daily USD values, net of costs, for three strategies and the benchmark fund."""
    inputs = Inputs(spark, data)
    gbp_quotes = get_gbp_quotes(inputs.exchange_rates())
    quotas = Quotas(inputs.sector_quotas())
    candidates = materialize(monthly_candidates(inputs, period))
    selection = quotas.cut(
        candidates.where(passes_screen(screen)), asset_order(), ["month"]
    )
    selection = materialize(selection.select("month", "ticker"))
    size_weights = dollars.select_and_weight(
        dollars.convert_to_dollars(candidates, gbp_quotes), quotas, screen
    )
    benchmark_selection = selection.withColumn("ticker", lit(benchmark)).distinct()

    all_selections = selection.union(benchmark_selection).union(
        size_weights.select("month", "ticker")
    )
    closes = materialize(
        get_current_closes(filter_selected(inputs.price_bars(), all_selections))
    )
    daily_returns = returns.compute_daily_returns(closes)
    min_variance = weights.optimise_weights(
        selection, daily_returns, weights.least_variance
    )
    targets = {
        "size": size_weights,
        "min_variance": weights.zero_small_weights(min_variance),
        "risk_parity": weights.optimise_weights(
            selection, daily_returns, weights.equal_risk
        ),
        "benchmark": benchmark_selection.withColumn("weight", lit(1.0)),
    }
    prices = materialize(
        valuation.build_daily_prices(remove_spikes(closes), gbp_quotes, period)
    )
    return valuation.values(targets, prices, period)


def _load_selection_and_closes(
    inputs: Inputs, period: Period, screen: Screen
) -> tuple[DataFrame, DataFrame]:
    """Return each month's selected tickers and the closes of tickers selected at least once."""
    selection = materialize(
        select_monthly(inputs, period, screen).select("month", "ticker")
    )
    return selection, get_current_closes(
        filter_selected(inputs.price_bars(), selection)
    )
