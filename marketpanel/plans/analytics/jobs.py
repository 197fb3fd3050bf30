"""Jobs that derive returns, signals and risk metrics from the current bars."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.config import (
    BENCHMARK_TICKER,
    MACRO_COLUMNS,
    STANDARD_SCREEN,
    STUDY_PERIOD,
    Period,
    Screen,
)
from marketpanel.plans.analytics import (
    comovement,
    covariance,
    horizons,
    returns,
    risk,
    signals,
)
from marketpanel.plans.ingest.bars import (
    get_current_bars,
    get_current_closes,
    get_priced_bars,
)
from marketpanel.plans.ingest.macro import build_macro_table
from marketpanel.plans.ingest.rates import get_gbp_quotes
from marketpanel.plans.universe.screening import load_assets
from marketpanel.plans.universe.selection import filter_selected, build_selected_load
from marketpanel.sources.inputs import Data, Inputs


def calendar_fill(spark: SparkSession, data: Data) -> DataFrame:
    """Align prices from all exchanges to one calendar, forward-filling holidays and gaps."""
    return returns.align_to_shared_calendar(
        get_priced_bars(Inputs(spark, data).price_bars())
    )


def daily_returns(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each ticker's daily returns from its current closes."""
    return returns.compute_daily_returns(
        get_current_closes(Inputs(spark, data).price_bars())
    )


def monthly_returns(spark: SparkSession, data: Data) -> DataFrame:
    """Aggregate daily prices into month-end closes and monthly returns."""
    return returns.compute_monthly_returns(
        get_current_closes(Inputs(spark, data).price_bars(), by_month=True)
    )


def survivorship_bias(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Compare monthly returns of tickers that pass and fail the minimum history requirement."""
    current_bars = get_current_bars(Inputs(spark, data).price_bars(), by_month=True)
    return returns.mean_returns_by_survival(current_bars, period, screen.min_days)


def sector_returns(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build equal-weighted monthly return indices for every market and sector."""
    assets = load_assets(Inputs(spark, data), period)
    return returns.sector_indices(monthly_returns(spark, data), assets)


def monthly_signals(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each ticker's month-end return, momentum, volatility, traded value and inflation."""
    inputs = Inputs(spark, data)
    macro = build_macro_table(inputs.macro_files())
    monthly = signals.month_end_signals(
        get_priced_bars(inputs.price_bars(), by_month=True), macro
    )
    return signals.with_momentum_rank(monthly).select(
        "ticker",
        "month",
        "ret",
        "momentum",
        "momentum_rank",
        "volatility",
        "traded_value",
        *MACRO_COLUMNS,
    )


def rolling_liquidity(
    spark: SparkSession, data: Data, *, screen: Screen = STANDARD_SCREEN
) -> DataFrame:
    """Compute rolling 90-day liquidity per ticker, showing changes a full-history mean hides."""
    current_bars = get_current_bars(Inputs(spark, data).price_bars())
    return signals.recent_liquidity(current_bars, screen.min_volume)


def horizon_returns(spark: SparkSession, data: Data) -> DataFrame:
    """Summarise each asset's USD returns over all one-, three- and five-year holding periods."""
    inputs = Inputs(spark, data)
    return horizons.holding_returns(
        get_current_closes(inputs.price_bars()),
        get_gbp_quotes(inputs.exchange_rates()),
        build_macro_table(inputs.macro_files()),
    )


def asset_risk(spark: SparkSession, data: Data) -> DataFrame:
    """Summarise each ticker's return, volatility, maximum drawdown and tail loss."""
    return risk.risk_summary(get_current_closes(Inputs(spark, data).price_bars()))


def ewma_volatility(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate exponentially weighted volatility per ticker and day."""
    return risk.weighted_volatility(daily_returns(spark, data))


def benchmark_beta(
    spark: SparkSession, data: Data, *, benchmark: str = BENCHMARK_TICKER
) -> DataFrame:
    """Estimate each ticker's yearly beta, alpha and correlation against the benchmark fund."""
    return risk.yearly_betas(daily_returns(spark, data), benchmark)


def inflation_sensitivity(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the sensitivity of each ticker's monthly returns to US and UK inflation."""
    macro = build_macro_table(Inputs(spark, data).macro_files())
    return risk.inflation_betas(monthly_returns(spark, data), macro)


def return_covariance(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Estimate the covariance and correlation of daily returns between the selected assets."""
    inputs = Inputs(spark, data)
    return _compute_universe_covariance(
        build_selected_load(inputs, period, screen).instruments, inputs
    )


def correlation_clusters(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Cluster the selected assets by return correlation, regardless of sector."""
    inputs = Inputs(spark, data)
    universe = build_selected_load(inputs, period, screen).instruments
    return covariance.cluster_by_correlation(
        universe.select("ticker"), _compute_universe_covariance(universe, inputs)
    )


def return_factors(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Extract the top three principal factors of monthly returns for tickers with full history."""
    vectors = comovement.unit_vectors(monthly_returns(spark, data), period)
    return comovement.principal_factors(vectors)


def near_twin_pairs(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find pairs with highly correlated monthly returns among tickers with full history."""
    vectors = comovement.unit_vectors(monthly_returns(spark, data), period)
    return comovement.find_correlated_pairs(vectors)


def _compute_universe_covariance(universe: DataFrame, inputs: Inputs) -> DataFrame:
    closes = get_current_closes(filter_selected(inputs.price_bars(), universe))
    return covariance.pairwise_covariance(
        returns.compute_daily_returns(closes), universe.count()
    )
