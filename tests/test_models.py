"""Test that the models learn synthetic signals, avoid look-ahead bias and are deterministic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from marketpanel import STUDY_PERIOD
from marketpanel.plans.models import forecast, jobs, peers
from marketpanel.plans.models.forecast import ReturnModel
from marketpanel.statements import load_statement
from tests.comparison import assert_same_rows, run_sql, sample_data
from tests.feeds import day, make_profile, collect_rows

EXAMPLES_SCHEMA = (
    "ticker string, month date, ret double, momentum double, volatility double, "
    "traded_value double, us_inflation_exp double, uk_cpi double, actual double"
)
FEATURES_SCHEMA = (
    "ticker string, log_volatility double, max_drawdown double, log_volume double"
)
CUTOFF_DATE = day("2017-12-01")


@pytest.fixture
def examples(table):
    """Three years of examples with a momentum signal, market noise and a few extreme outliers."""
    rng = random.Random(1)
    rows = []
    for month in STUDY_PERIOD.months()[:36]:
        market_return = rng.gauss(0, 0.04)
        for i in range(60):
            momentum = rng.gauss(0, 0.3)
            actual = (
                99.0
                if rng.random() < 0.002
                else market_return + momentum / 10 + rng.gauss(0, 0.04)
            )
            features = (rng.gauss(0, 0.05), momentum, rng.random(), None, 2.0, None)
            rows.append((f"T{i}", month, *features, actual))
    return table(EXAMPLES_SCHEMA, rows)


def test_training_is_independent_of_future_labels_and_partitioning(examples):
    test_df = examples.where(col("month") >= CUTOFF_DATE)
    perturbed_df = examples.repartition(3).withColumn(
        "actual",
        when(col("month") < CUTOFF_DATE, col("actual")).otherwise(-col("actual")),
    )
    expected, actual = (
        ReturnModel.fit(df, CUTOFF_DATE).predict(test_df)
        for df in (examples, perturbed_df)
    )
    assert collect_rows(expected) == collect_rows(actual)


def test_walk_forward_learns_signal_and_scores_match_pandas(examples):
    forecasts = forecast.forecast_by_year(examples, [2016, 2018])
    pdf = forecasts.toPandas()
    monthly_corr = pdf.groupby("month")[["predicted", "actual"]].corr(method="spearman")
    spearman = monthly_corr.xs("predicted", level=1).actual.mean()
    baseline = examples.where(col("month") < CUTOFF_DATE).toPandas().actual.mean()
    errors = [
        (pdf.actual - prediction).abs().mean()
        for prediction in (baseline, pdf.predicted)
    ]
    [scores] = collect_rows(forecast.score_by_year(forecasts))
    assert scores == pytest.approx((2018, 23 * 60, 12 * 60, *errors, spearman))
    assert spearman > 0.3 and errors[1] < errors[0]


def test_stored_walk_forward_forecasts_beat_chance_on_sample_data(spark, store):
    data = sample_data("sf0.1")
    scores = jobs.forecast_walk_forward(spark, data, store=store, years=[2020, 2025])
    scores = scores.toPandas()
    stored = store.read(jobs.TEST_FORECASTS_TABLE).toPandas()
    errors = (
        (stored.actual - stored.predicted)
        .abs()
        .groupby(stored.year)
        .agg(["size", "mean"])
    )
    np.testing.assert_allclose(
        scores.sort_values("year")[["n_test", "model_mae"]], errors
    )
    assert (scores.n_test >= 3000).all() and (scores.rank_correlation > 0).all()
    assert (scores.model_mae <= 1.25 * scores.baseline_mae).all()


def test_sector_imputation_beats_majority_class_on_sample_data(spark):
    test_pdf = (
        jobs.sector_imputation(spark, sample_data("sf0.1"))
        .where("role = 'test'")
        .toPandas()
    )
    baseline_accuracy = test_pdf.known_sector.value_counts(normalize=True).max()
    assert (
        test_pdf.predicted_sector == test_pdf.known_sector
    ).mean() >= baseline_accuracy + 0.5


def test_rank_correlation_is_zero_for_month_with_constant_forecasts(table):
    schema = "year int, month date, n_train bigint, baseline double, actual double, predicted double"
    rows = [(2018, CUTOFF_DATE, 5, 0.0, actual, 1.0) for actual in (1.0, 3.0)]
    assert collect_rows(forecast.score_by_year(table(schema, rows))) == [
        (2018, 5, 2, 2.0, 1.0, 0.0)
    ]


def test_return_forecast_saves_model_and_predicts_all_test_examples(
    spark, odd_data, store
):
    forecasts = jobs.return_forecast(spark, odd_data, store=store)
    expected_sql = f"""
        WITH examples AS ({load_statement("forecast_examples")})
        SELECT ticker, month,
               (SELECT count(actual) FROM examples WHERE month < '2022-12-01') AS n_train, actual
        FROM examples WHERE month >= '2022-12-01'"""
    assert_same_rows(forecasts.drop("predicted"), run_sql(expected_sql, odd_data))
    assert np.isfinite(forecasts.toPandas().predicted).all()
    assert store.files.exists(store.folder(jobs.RETURN_MODEL))


@pytest.mark.parametrize(
    "job", [jobs.return_forecast, jobs.universe_forecast, jobs.asset_clusters]
)
def test_empty_history_returns_no_rows(spark, land, job):
    assert job(spark, land()).isEmpty()


def test_sector_imputation_learns_from_descriptions_without_label_leakage(
    spark, land, store
):
    # Synthetic descriptions. Every held-out ticker has a label that is absent from the training set.
    rng = random.Random(2)
    keywords = {
        "Energy": ["oil", "gas", "wells", "drills"],
        "Utilities": ["water", "grid", "pipes"],
    }
    true_sectors = {f"T{i:02}": rng.choice(list(keywords)) for i in range(1, 51)}

    def make_profile_with_summary(ticker, sector):
        text = " ".join(
            rng.choices(
                [*keywords[true_sectors.get(ticker, "Energy")], "the", "firm"], k=12
            )
        )
        return make_profile(
            ticker,
            {"sector": sector, "longBusinessSummary": rng.choice([text, text.upper()])},
        )

    held_out = list(true_sectors)[4::5]
    profiles = [
        make_profile_with_summary(
            ticker, "ETF" if ticker in held_out else true_sectors[ticker]
        )
        for ticker in true_sectors
    ]
    profiles += [
        make_profile_with_summary("LOST", "energy "),
        make_profile("MUTE", {"longBusinessSummary": 7}),
    ]
    quotas = [
        ("US", "Energy", 1),
        ("UK", "Energy", 1),
        ("US", "Utilities", 1),
        ("ETF", "ETF", 1),
    ]
    data = land(instrument_profiles=profiles, sector_quotas=quotas)
    bad_sector_row, bad_summary_row, *test_rows = collect_rows(
        jobs.sector_imputation(spark, data, store=store)
    )
    assert (
        bad_sector_row == ("LOST", "unknown", None, "Energy")
        and bad_summary_row[3] in keywords
    )
    assert test_rows == [
        (ticker, "test", "ETF", true_sectors[ticker]) for ticker in held_out
    ]
    proposals = collect_rows(store.read(jobs.SECTOR_PROPOSALS_TABLE))
    assert proposals == [("LOST", "Energy", 1000), ("MUTE", bad_summary_row[3], 1000)]


@pytest.mark.parametrize("sector", ["Energy", None])
def test_sector_imputation_without_descriptions_predicts_sole_label_or_null(
    spark, land, sector
):
    data = land(
        instrument_profiles=[
            make_profile("A", {"sector": sector}),
            make_profile("B", {}),
        ]
    )
    assert collect_rows(jobs.sector_imputation(spark, data))[-1] == (
        "B",
        "unknown",
        None,
        sector,
    )


def test_clusters_are_compact_and_numbered_by_min_ticker(spark):
    data = sample_data("sf0.01")
    clusters = jobs.asset_clusters(spark, data)
    assert_same_rows(
        clusters.drop("cluster"), run_sql(load_statement("peer_features"), data)
    )
    assert collect_rows(
        peers.assign_peer_groups(clusters.drop("cluster").repartition(3))
    ) == collect_rows(clusters)

    pdf = clusters.toPandas().sort_values("ticker")
    features = pdf[list(peers.FEATURES)]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(pdf.cluster).mean().to_numpy()
    distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert list(pdf.cluster.unique()) == list(range(8))
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert distances[np.arange(len(pdf)), pdf.cluster].sum() <= 0.4 * points.size


@pytest.mark.parametrize("n_points", [1, 3, 9])
def test_identical_points_share_cluster_and_no_cluster_is_empty(table, n_points):
    exponents = [0] * 40 + list(range(n_points))
    rows = [
        (f"T{i:02}", -1.0, 0.5, 10.0**exponent) for i, exponent in enumerate(exponents)
    ]
    clusters = peers.assign_peer_groups(table(FEATURES_SCHEMA, rows)).toPandas()
    assert set(clusters.cluster) == set(range(min(n_points, 8)))
    assert (clusters.groupby("log_volume").cluster.nunique() == 1).all()
