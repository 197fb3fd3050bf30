"""Test portfolio weights against their optimality conditions, using pandas covariance matrices."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel import Period
from marketpanel.plans.portfolio import backtest, jobs, solvers, weights
from marketpanel.statements import load_statement
from tests.comparison import run_sql
from tests.feeds import day, collect_rows


@st.composite
def covariances(draw):
    """Generate small-sample shrunk covariances with duplicate assets and widely varying scales."""
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    n_assets = draw(st.integers(1, 60))
    n_days = draw(st.integers(2, 80))
    returns = rng.normal(size=(n_assets, n_days)) + rng.normal(size=n_days)
    returns *= 10 ** rng.uniform(-draw(st.integers(0, 6)), 0, (n_assets, 1))
    sample_cov = np.atleast_2d(np.cov(returns[rng.integers(n_assets, size=n_assets)]))
    return 0.9 * sample_cov + 0.1 * np.diag(np.diag(sample_cov))


def assert_optimal(covariance, gains, cap, solution, tolerance=1e-7):
    """Assert that the solution is feasible and no pairwise reallocation improves the objective."""
    assert solution.min() >= 0 and solution.max() <= cap
    assert solution.sum() == pytest.approx(1, abs=tolerance)
    gradient = covariance @ solution - gains
    slack = tolerance * (np.abs(covariance) @ solution + np.abs(gains))
    assert (gradient - slack)[solution > 0].max() <= (gradient + slack)[
        solution < cap
    ].min()


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(covariances(), st.booleans(), st.booleans())
def test_long_only_weights_are_optimal(covariance, capped, with_gains):
    n_assets = len(covariance)
    cap = max(0.05, 1.5 / n_assets) if capped else np.inf
    gains = with_gains * np.random.default_rng(0).normal(
        0, np.median(np.diag(covariance)), n_assets
    )
    assert_optimal(
        covariance, gains, cap, solvers.solve_long_only(covariance, gains, cap)
    )


@settings(deadline=None, derandomize=True, database=None)
@given(covariances())
def test_risk_parity_weights_have_equal_risk_contributions(covariance):
    solution = solvers.solve_risk_parity(covariance)
    contributions = solution * (covariance @ solution)
    assert solution.min() > 0 and solution.sum() == pytest.approx(1)
    np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-8)


@pytest.fixture(scope="module")
def monthly_covariances(odd_data):
    returns = run_sql(load_statement("daily_returns"), odd_data).to_pandas(
        date_as_object=False
    )
    returns = returns.pivot(index="date", columns="ticker", values="ret")
    cov_by_month = {}
    selection = run_sql(load_statement("universe_monthly"), odd_data).to_pandas()
    for month, assets in selection.groupby("month"):
        trailing_returns = returns[
            month - pd.DateOffset(months=11) : month + pd.offsets.MonthEnd()
        ]
        trailing_returns = (
            trailing_returns[sorted(assets.ticker)].dropna(how="all").fillna(0)
        )
        sample_cov = trailing_returns.loc[:, trailing_returns.nunique() > 1].cov()
        cov_by_month[month] = 0.9 * sample_cov + 0.1 * np.diag(np.diag(sample_cov))
    return cov_by_month


def validate_monthly_weights(weights_df, cov_by_month):
    """Check each month's tickers and volatility, then yield its covariance matrix and weights."""
    pdf = weights_df.toPandas().sort_values("ticker")
    assert set(pdf.month) == set(cov_by_month)
    for month, assets in pdf.groupby("month"):
        covariance = cov_by_month[month].to_numpy()
        solution = assets.weight.to_numpy()
        assert list(assets.ticker) == list(cov_by_month[month])
        volatility = np.sqrt(252 * solution @ covariance @ solution)
        np.testing.assert_allclose(assets.portfolio_volatility, volatility, rtol=1e-3)
        yield covariance, solution


def test_min_variance_weights_match_brute_force_search(
    spark, odd_data, monthly_covariances
):
    result = jobs.min_variance_weights(spark, odd_data)
    for covariance, solution in validate_monthly_weights(result, monthly_covariances):
        candidates = []
        for subset in range(1, 2 ** len(solution)):
            mask = subset >> np.arange(len(solution)) & 1 == 1
            candidate = np.zeros(len(solution))
            candidate[mask] = np.linalg.solve(
                covariance[np.ix_(mask, mask)], np.ones(mask.sum())
            )
            if candidate.min() >= 0:
                candidates.append(candidate / candidate.sum())
        best = min(candidates, key=lambda w: w @ covariance @ w)
        np.testing.assert_allclose(solution, np.where(best < 1e-6, 0, best), atol=1e-9)


def test_risk_parity_weights_are_stored_by_month(
    spark, odd_data, store, monthly_covariances
):
    jobs.risk_parity_weights(spark, odd_data, store=store)
    for covariance, solution in validate_monthly_weights(
        store.read(jobs.RISK_PARITY_TABLE), monthly_covariances
    ):
        contributions = solution * (covariance @ solution)
        assert solution.sum() == pytest.approx(1)
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-7)


def test_weight_cap_is_enforced_after_redistribution(table):
    aum_values = [2**62, 2**62, 1000, 10, 10, 20, 0, -5, None]
    rows = [(day("2024-01-01"), f"T{n}", aum) for n, aum in enumerate(aum_values)]
    capped = weights.compute_capped_size_weights(
        table("month date, ticker string, aum bigint", rows)
    )
    assert [row[-1] for row in collect_rows(capped)] == pytest.approx(
        [0.25] * 3 + [1 / 16, 1 / 16, 1 / 8]
    )


def test_turnover_uses_drifted_weights_and_is_null_after_empty_month(table):
    january, february, march, april, may = (day(f"2024-0{n}-01") for n in range(1, 6))
    selection = [
        (january, "A"),
        (january, "B"),
        (february, "A"),
        (february, "C"),
        (april, "A"),
    ]
    returns = table(
        "ticker string, month date, ret double",
        [("A", february, 2.0), ("C", march, -0.5)],
    )
    target_weights = backtest.equal_weights(
        table("month date, ticker string", selection)
    )
    assert collect_rows(
        backtest.compute_performance(
            backtest.compute_positions(target_weights, returns)
        )
    ) == [
        (february, 2, 1, 1.0, None, 2.0),
        (march, 2, 1, -0.25, 0.5, 1.5),
        (may, 1, 1, 0.0, None, 1.5),
    ]


def test_forecast_portfolio_is_fully_invested_and_rebalances_net_to_zero(
    spark, odd_data, store
):
    period = Period(end=day("2019-07-01"))
    holdings = jobs.forecast_portfolio(
        spark, odd_data, store=store, period=period
    ).toPandas()
    trades = store.read(jobs.TRADES_TABLE).toPandas()
    assert sorted(set(holdings.month)) == Period(day("2017-12-01"), period.end).months()
    assert (holdings.weight > 0).all() and holdings.predicted.notna().all()
    np.testing.assert_allclose(holdings.groupby("month").weight.sum(), 1)
    n_holdings = holdings.groupby("month").weight.transform("size")
    assert (holdings.weight <= np.maximum(0.05, 1.5 / n_holdings) + 1e-9).all()
    initial_net, *rebalance_nets = trades.groupby("month").trade.sum()
    assert initial_net == pytest.approx(1) and rebalance_nets == pytest.approx(
        [0] * len(rebalance_nets), abs=1e-9
    )


def test_weight_increases_with_predicted_return_up_to_cap():
    assets = pd.DataFrame({"predicted": [0.5, 0.012, 0.01, -0.5]})
    solution = weights.return_against_risk(np.eye(4) * 1e-4, assets)
    assert solution[0] == 1.5 / 4 > solution[1] > solution[2] > solution[3] == 0


def test_forecast_weights_are_mean_variance_optimal():
    rng = np.random.default_rng(0)
    covariance = np.cov(rng.normal(0, 0.02, (60, 250)))
    assets = pd.DataFrame({"predicted": rng.normal(0.01, 0.005, 60)})
    solution = weights.return_against_risk(covariance, assets)
    gradient = assets.predicted - weights.RISK_AVERSION * 21 * covariance @ solution
    assert solution.sum() == pytest.approx(1) and solution.max() == pytest.approx(0.05)
    assert (
        gradient[solution < 0.05 - 1e-9].max() <= gradient[solution > 1e-9].min() + 1e-9
    )
