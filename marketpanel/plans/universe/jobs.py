"""Jobs that clean the panel, select the universe and explain the selection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketpanel.config import (
    MONTHLY_SCREEN,
    STANDARD_SCREEN,
    STUDY_PERIOD,
    Period,
    Screen,
)
from marketpanel.functions.tickers import market
from marketpanel.operators.rows import stack
from marketpanel.plans.panel.load import PANEL_TABLE, Load, store_panel
from marketpanel.plans.universe import explain, layers, monthly, screening, sectors
from marketpanel.plans.universe.rebuild import Rebuild
from marketpanel.plans.universe.selection import (
    Quotas,
    select_assets,
    build_selected_load,
)
from marketpanel.sources.inputs import Data, Inputs
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store

MONTHLY_UNIVERSE_TABLE = "universe_monthly"

RERUN_ENDS = (date(2025, 7, 1), STUDY_PERIOD.end)


def full_rebuild(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period | None = None,
    screen: Screen = STANDARD_SCREEN,
    restart: bool = False,
) -> DataFrame:
    """Rebuild all layers and reports, by default up to today, and summarize the four stored layers.

    The expensive panel load runs first. The remaining steps run separately, using only the state
    persisted in the store. An interrupted run resumes the same way unless `restart` is set.
    """
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    Rebuild(inputs, store, period, screen).run(stop_after="panel", restart=restart)
    resumed_rebuild = Rebuild(inputs, store, period, screen)
    resumed_rebuild.run()
    return resumed_rebuild.describe_layers()


def rerun_layers(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    screen: Screen = STANDARD_SCREEN,
    ends: Sequence[date] = RERUN_ENDS,
) -> DataFrame:
    """Reload for each end date without overwriting the clean table, to show how it goes stale."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    quotas = Quotas(inputs.sector_quotas())
    reports = []
    for run_no, end in enumerate(ends, start=1):
        layer_dfs = {
            "panel": store_panel(Load.read(inputs, Period(end=end)), store),
            "clean": layers.store_clean(store, inputs.sector_overrides()),
            "universe": layers.store_universe_rows(store, quotas, screen),
        }
        report_df = stack(layers.describe(name, df) for name, df in layer_dfs.items())
        reports.append(materialize(report_df.select(lit(run_no).alias("run_no"), "*")))
    return stack(reports).drop("first_date")


def clean_panel(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    replace: bool = False,
) -> DataFrame:
    """Write the panel with sector overrides applied, overwriting only if `replace` is set.

    The panel is loaded first if it is missing from the store.
    """
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    if not store.exists(PANEL_TABLE):
        store_panel(Load.read(inputs, period), store)
    return layers.store_clean(store, inputs.sector_overrides(), replace)


def quality_report(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Count total and passing assets per market group in the stored clean table."""
    clean_df = layers.stored_clean(
        store or Store.scratch(spark), Inputs(spark, data), period
    )
    return screening.count_passing_assets(
        screening.aggregate_panel_assets(clean_df), screen
    )


def universe_rows(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Overwrite the row-level universe table, where quotas count daily rows rather than assets."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    layers.stored_clean(store, inputs, period)
    return layers.store_universe_rows(store, Quotas(inputs.sector_quotas()), screen)


def universe_assets(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Select and store the largest eligible assets per market and sector, up to the quota."""
    inputs = Inputs(spark, data)
    store = store or Store.scratch(spark)
    assets_df = screening.load_assets(inputs, period)
    selected_df = select_assets(assets_df, Quotas(inputs.sector_quotas()), screen)
    return store.replace(layers.UNIVERSE_ASSETS_TABLE, selected_df)


def universe_history(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Build and store the full daily history for the selected assets only."""
    history_df = build_selected_load(Inputs(spark, data), period, screen).panel()
    return (store or Store.scratch(spark)).replace(
        layers.UNIVERSE_HISTORY_TABLE, history_df
    )


def ticker_metrics(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Return the market, size, liquidity, history and screen result for each loaded asset."""
    return screening.load_assets(Inputs(spark, data), period).select(
        "ticker",
        market().alias("market"),
        "sector",
        "aum",
        "n_days",
        "n_dates",
        "first_date",
        "last_date",
        "avg_volume",
        screening.passes_screen(screen).alias("passes"),
    )


def override_audit(
    spark: SparkSession, data: Data, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report the effect of each sector override, so unused and redundant rules can be removed."""
    inputs = Inputs(spark, data)
    tickers_df = Load.read(inputs, period).panel_tickers()
    return sectors.summarize_rule_effects(inputs.sector_overrides(), tickers_df)


def selection_reasons(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Explain why each loaded asset is included in or excluded from the universe."""
    inputs = Inputs(spark, data)
    return explain.explain_selection(
        screening.load_assets(inputs, period), inputs.sector_quotas(), screen
    )


def quota_usage(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Report the usage and size cutoff for each quota."""
    return explain.summarize_quota_usage(
        *_load_evaluated_assets(Inputs(spark, data), period, screen)
    )


def quota_reallocation(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Fill the universe by reallocating unused quota to the same market's next-largest assets."""
    return explain.reallocate_unused_quota(
        *_load_evaluated_assets(Inputs(spark, data), period, screen)
    )


def screen_sensitivity(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = STANDARD_SCREEN,
) -> DataFrame:
    """Report how the screen results and the universe change under alternative thresholds."""
    return explain.compute_sensitivity(
        *_load_evaluated_assets(Inputs(spark, data), period, screen), screen
    )


def universe_monthly(
    spark: SparkSession,
    data: Data,
    *,
    store: Store | None = None,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Reselect and store the universe at each month end, limited to `months` if given."""
    months = [month.replace(day=1) for month in months or period.months()]
    selection_df = monthly.select_monthly(Inputs(spark, data), period, screen, months)
    store = store or Store.scratch(spark)
    return monthly.store_by_month(store, MONTHLY_UNIVERSE_TABLE, selection_df, months)


def universe_changes(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = STUDY_PERIOD,
    screen: Screen = MONTHLY_SCREEN,
) -> DataFrame:
    """List the assets that enter, exit or change sector at each monthly rebalance."""
    selection_df = materialize(
        monthly.select_monthly(Inputs(spark, data), period, screen)
    )
    return monthly.find_selection_changes(selection_df, period.months()[1:])


def _load_evaluated_assets(
    inputs: Inputs, period: Period, screen: Screen
) -> tuple[DataFrame, Quotas]:
    quotas = Quotas(inputs.sector_quotas())
    return (
        explain.evaluate_assets(screening.load_assets(inputs, period), quotas, screen),
        quotas,
    )
