"""Tests for linear algebra against NumPy on full matrices, and for singular regressions."""

import itertools

import numpy as np
import pandas as pd
import pytest

from marketpanel import STUDY_PERIOD
from marketpanel.plans.analytics import comovement, covariance, jobs, risk
from tests.feeds import collect_rows, weekdays

MONTHS = STUDY_PERIOD.months()
MONTHLY_RETURNS_SCHEMA = "ticker string, month date, ret double"


@pytest.fixture
def vectors(table):
    """Return a function that builds unit vectors from a dict of monthly returns by ticker."""

    def build(returns):
        rows = [
            (ticker, *pair)
            for ticker, series in returns.items()
            for pair in zip(MONTHS, series)
        ]
        return comovement.unit_vectors(
            table(MONTHLY_RETURNS_SCHEMA, rows), STUDY_PERIOD
        )

    return build


def long_history_returns(spark, data):
    monthly_returns = jobs.monthly_returns(spark, data).toPandas()
    returns = (
        monthly_returns.pivot(index="month", columns="ticker", values="ret")
        .loc[MONTHS]
        .dropna(axis=1)
    )
    return returns.loc[:, returns.nunique() > 1]


def test_factors_match_correlation_matrix_eigenvectors(spark, odd_data):
    returns = long_history_returns(spark, odd_data)
    eigenvalues, eigenvectors = np.linalg.eigh(returns.corr())
    factors = jobs.return_factors(spark, odd_data).toPandas()
    assert sorted(set(factors.factor)) == [1, 2, 3]
    for rank, factor in factors.groupby("factor"):
        eigenvector = eigenvectors[:, -rank]
        expected = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        assert dict(zip(factor.ticker, factor.loading)) == pytest.approx(
            dict(zip(returns, expected))
        )
        np.testing.assert_allclose(
            factor.variance_share, eigenvalues[-rank] / len(eigenvalues)
        )


def test_anticorrelated_tickers_yield_one_factor_signed_by_smaller_symbol(vectors):
    base_returns = np.random.default_rng(1).normal(size=len(MONTHS))
    returns = {
        "B": base_returns,
        "A": -3 * base_returns,
        "FLAT": base_returns * 0 + 0.1,
        "SHORT": base_returns[:-1],
    }
    assert collect_rows(comovement.principal_factors(vectors(returns))) == [
        ("A", 1, pytest.approx(0.5**0.5), pytest.approx(1)),
        ("B", 1, pytest.approx(-(0.5**0.5)), pytest.approx(1)),
    ]


def test_empty_input_yields_no_factors_or_correlated_pairs(vectors):
    assert comovement.principal_factors(vectors({})).isEmpty()
    assert comovement.find_correlated_pairs(vectors({})).isEmpty()


def test_correlated_pairs_have_no_false_positives_and_high_recall(vectors):
    rng = np.random.default_rng(2)
    market_returns, shared_returns = rng.normal(size=(2, len(MONTHS)))
    returns = {f"COPY{n}": shared_returns for n in range(30)}
    for n in range(80):
        ticker_returns = market_returns + rng.normal(size=len(MONTHS))
        returns |= {
            f"T{n}": ticker_returns,
            f"T{n}-B": ticker_returns + rng.normal(0, 0.45, len(MONTHS)),
        }
    exact_corr = pd.DataFrame(returns).corr()
    expected_pairs = {
        pair
        for pair in itertools.combinations(sorted(returns), 2)
        if exact_corr.loc[pair] >= 0.95
    }

    rows = collect_rows(
        comovement.find_correlated_pairs(vectors(returns), block_size=8)
    )
    actual_pairs = {row[:2] for row in rows}
    assert len(actual_pairs) == len(rows) and actual_pairs <= expected_pairs
    assert (
        len(expected_pairs - actual_pairs) <= 1
        and len(expected_pairs) > 30 * 29 / 2 + 20
    )
    assert all(
        correlation == pytest.approx(exact_corr.loc[a, b]) for a, b, correlation in rows
    )


def test_share_classes_are_detected_as_correlated_pair(spark, odd_data):
    pairs_df = jobs.near_twin_pairs(spark, odd_data)
    assert collect_rows(pairs_df, "ticker_a", "ticker_b") == [("AAA", "AAA-B")]


def test_tiled_covariance_matches_numpy(table):
    rng = np.random.default_rng(3)
    days = weekdays("2024-01-01", "2024-01-19")
    returns = pd.DataFrame(
        rng.normal(size=(len(days), 12)), days, [f"T{n:02}" for n in range(12)]
    )
    returns["T03"] = 0.1
    returns = returns.mask(rng.random(returns.shape) < 0.55)
    rows = [(ticker, date, ret) for (date, ticker), ret in returns.stack().items()]
    pairs_df = covariance.pairwise_covariance(
        table("ticker string, date date, ret double", rows), 12, 3
    )

    expected = []
    for a, b in itertools.combinations_with_replacement(returns, 2):
        x, y = returns[[a, b]].dropna().to_numpy().T
        if len(x) >= 2:
            correlation = (
                None if "T03" in (a, b) else pytest.approx(np.corrcoef(x, y)[0, 1])
            )
            expected.append(
                (a, b, len(x), pytest.approx(np.cov(x, y)[0, 1]), correlation)
            )
    assert collect_rows(pairs_df) == expected


@pytest.mark.parametrize("us_moves", ["steady", "with_uk", "freely"])
def test_inflation_betas_require_non_collinear_regressors(table, us_moves):
    rng = np.random.default_rng(4)
    uk_changes = rng.uniform(0, 0.01, 40)
    us_changes = {
        "steady": np.full(40, 0.1),
        "with_uk": 3 * uk_changes,
        "freely": rng.normal(size=40),
    }[us_moves]
    levels = zip(MONTHS, np.cumsum(us_changes), 100 * np.cumprod(1 + uk_changes))
    macro_df = table("date date, us_inflation_exp double, uk_cpi double", levels)
    returns = [
        ("A", month, 0.5 + 2 * x - 3 * y)
        for month, x, y in zip(MONTHS, us_changes, uk_changes)
    ]
    returns += [("FLAT", month, 0.25) for month in MONTHS[:40]]
    exact_fit, constant_fit = (
        row[1:]
        for row in collect_rows(
            risk.inflation_betas(table(MONTHLY_RETURNS_SCHEMA, returns), macro_df)
        )
    )
    if us_moves == "freely":
        assert exact_fit == pytest.approx((39, 0.5, 2, -3, 1))
        assert constant_fit == pytest.approx((39, 0.25, 0, 0, None))
    else:
        assert exact_fit == constant_fit == (39, None, None, None, None)
