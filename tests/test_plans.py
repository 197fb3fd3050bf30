"""Test the physical plan properties that the jobs rely on to scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrameWriter

from marketpanel import STUDY_PERIOD, Inputs
from marketpanel.config import MONTHLY_SCREEN, STANDARD_SCREEN
from marketpanel.plans.analytics import jobs as analytics
from marketpanel.plans.audit import deliveries
from marketpanel.plans.audit import jobs as audit
from marketpanel.plans.universe import monthly, screening, selection
from marketpanel.plans.universe import steps as universe_steps
from tests.feeds import make_bar


@pytest.fixture(autouse=True)
def as_if_large(settings):
    """Simulate planning for large inputs, where only explicitly hinted tables are broadcast."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.maxMetadataStringLength", "1000")


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    plan = stdout.getvalue()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    return plan


def get_shuffle_keys(plan: str) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\),", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_deliveries_are_aggregated_by_day_before_shuffle_by_ticker(spark, odd_data):
    plan = get_query_plan(analytics.daily_returns(spark, odd_data))
    assert get_shuffle_keys(plan) == ["ticker", "ticker, date"]
    assert "partial_max" in plan and "volume" not in plan


def test_risk_metrics_share_one_shuffle_by_ticker(spark, odd_data):
    assert get_shuffle_keys(get_query_plan(analytics.asset_risk(spark, odd_data))) == [
        "ticker",
        "ticker, date",
    ]


@pytest.mark.parametrize("job", [analytics.calendar_fill, audit.history_gaps])
def test_calendar_and_prices_share_one_scan(spark, odd_data, job):
    result = job(spark, odd_data)
    result.toArrow()
    final_plan, _ = get_query_plan(result).split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1


def test_selections_scan_bars_once_and_apply_sector_limit_before_shuffle(
    spark, odd_data
):
    inputs = Inputs(spark, odd_data)
    assets = screening.load_assets(inputs, STUDY_PERIOD)
    quotas = selection.Quotas(inputs.sector_quotas())
    for selected in (
        selection.select_assets(assets, quotas, STANDARD_SCREEN),
        monthly.select_monthly(inputs, STUDY_PERIOD, MONTHLY_SCREEN),
    ):
        plan = get_query_plan(selected)
        assert plan.count("price_bars.parquet") == 1
        assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of every intermediate result written to Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_query_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_ranking_never_shuffles_raw_rows_by_ticker_alone(
    spark, odd_data, written_plans
):
    universe_steps.sector_rank(spark, odd_data)
    raw_scan_plans = [plan for plan in written_plans if "price_bars.parquet" in plan]
    assert raw_scan_plans and all(
        "ticker" not in get_shuffle_keys(plan) for plan in raw_scan_plans
    )


def test_hot_keys_are_filtered_out_before_bars_are_shuffled(spark, land):
    revised_bars = [
        make_bar("B", "2024-01-02"),
        make_bar("B", "2024-01-02", 11.0, fetched="2026-03-01"),
    ]
    bars = Inputs(
        spark, land(price_bars=[make_bar("A", "2024-01-02")] * 50 + revised_bars)
    ).price_bars()
    revisions = deliveries.find_revisions(bars, rows_per_task=10)
    pre_shuffle_plan = (
        get_query_plan(revisions)
        .split("Exchange hashpartitioning", 1)[1]
        .split("FileScan")[0]
    )
    assert re.search("BroadcastHashJoin .*LeftAnti", pre_shuffle_plan)
    assert revisions.count() == 1


def test_quota_selection_scans_bars_twice(spark, odd_data, written_plans):
    final_plan = get_query_plan(universe_steps.quota_us(spark, odd_data))
    assert "".join([final_plan, *written_plans]).count("price_bars.parquet") == 2
