"""Gradient-boosted trees that forecast a ticker's next-month return."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    isnotnull,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from marketpanel.functions.numbers import finite_or_null, has_multiple_values
from marketpanel.operators.ordered import with_descending_rank
from marketpanel.operators.rows import stack
from marketpanel.plans.analytics.returns import value_at_month_offset
from marketpanel.plans.analytics.signals import month_end_signals
from marketpanel.plans.ingest.bars import get_priced_bars
from marketpanel.plans.ingest.macro import build_macro_table
from marketpanel.plans.models.training import SEED, repartition_deterministically
from marketpanel.sources.inputs import Inputs
from marketpanel.sources.scratch import materialize

GBT_PARAMS = {
    "maxIter": 10,
    "maxDepth": 3,
    "stepSize": 0.2,
    "minInstancesPerNode": 10,
    "seed": SEED,
}
MIN_BINS = 32
# Exclude macro features: they are the same for all tickers, so trees would only memorise months.
PRICE_SIGNALS = ("ret", "momentum", "volatility", "traded_value")
ORDINARY_RETURN = 0.1
# Replaces missing feature values. It is below any real value, so a tree split can isolate it.
MISSING_SENTINEL = -1e30
CONCURRENT_FITS = 8
# Round for reproducibility: further digits depend on floating-point summation order.
FORECAST_DECIMALS = 9
SCORE_DECIMALS = 12


def with_target(signals: DataFrame) -> DataFrame:
    """Add next month's return as `actual`, and drop rows missing return, momentum or volatility."""
    examples = signals.withColumn("actual", value_at_month_offset("ret", 1))
    return examples.dropna(subset=["ret", "momentum", "volatility"])


def read_examples(inputs: Inputs) -> DataFrame:
    """Build the examples for all tickers, materialized for reuse across training passes."""
    macro = build_macro_table(inputs.macro_files())
    priced_bars = get_priced_bars(inputs.price_bars(), by_month=True)
    return materialize(with_target(month_end_signals(priced_bars, macro)))


@dataclass(frozen=True)
class ReturnModel:
    """A fitted return model. `pipeline` is None if the training set was empty."""

    pipeline: PipelineModel | None
    n_train: int
    mean_target: float | None
    numbers: Sequence[str]
    categories: Sequence[str]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        before: date,
        numeric_cols: Sequence[str] = PRICE_SIGNALS,
        categorical_cols: Sequence[str] = (),
        huber_delta: float = ORDINARY_RETURN,
    ) -> "ReturnModel":
        """Train on all labelled examples whose month is earlier than `before`.

        Targets are not clipped. Instead, Huber weights on the squared errors cap the influence of
        targets whose magnitude exceeds `huber_delta`, so an outlier such as a price in the wrong
        unit cannot dominate the fit. Set `huber_delta` to infinity for unweighted least squares.
        """
        labelled = examples.where(isnotnull("actual") & (col("month") < before))
        n_train, mean_target, min_target, max_target = labelled.agg(
            count("*"), avg("actual"), F.min("actual"), F.max("actual")
        ).first()
        if n_train == 0:
            return cls(None, 0, None, numeric_cols, categorical_cols)

        weight = least(try_divide(lit(huber_delta), F.abs("actual")), lit(1.0))
        train_df = _with_features(
            labelled.withColumn("weight", weight), numeric_cols, categorical_cols
        )
        train_df = repartition_deterministically(train_df, n_train, "ticker", "month")
        indexers = [
            StringIndexer(
                inputCol=f"{name}_text", outputCol=f"{name}_input", handleInvalid="keep"
            )
            for name in categorical_cols
        ]
        encoders = [indexer.fit(train_df) for indexer in indexers]
        feature_cols = [f"{name}_input" for name in (*numeric_cols, *categorical_cols)]
        stages = [
            *encoders,
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
        ]
        n_bins = max(
            [MIN_BINS, *(len(encoder.labelsArray[0]) + 1 for encoder in encoders)]
        )
        regressor = GBTRegressor(
            labelCol="actual", weightCol="weight", maxBins=n_bins, **GBT_PARAMS
        )
        gbt_model = regressor.fit(PipelineModel(stages).transform(train_df))
        pipeline = PipelineModel(
            [*stages, gbt_model, _build_postprocessor(min_target, max_target)]
        )
        return cls(pipeline, n_train, mean_target, numeric_cols, categorical_cols)

    def stored(self, path: str) -> "ReturnModel":
        """Save the pipeline to `path` and return the reloaded model."""
        if self.pipeline is None:
            return self
        self.pipeline.write().overwrite().save(path)
        return replace(self, pipeline=PipelineModel.load(path))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add `n_train` and `predicted`, which is clipped to the range of the training targets.

        Return an empty DataFrame if the training set was empty.
        """
        if self.pipeline is None:
            scored = examples.limit(0).withColumn("predicted", lit(None).cast("double"))
        else:
            scored = self.pipeline.transform(
                _with_features(examples, self.numbers, self.categories)
            )
        n_train = lit(self.n_train).cast("bigint").alias("n_train")
        return scored.select(*examples.columns, n_train, "predicted")

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's name and importance, as its share of the split gain."""
        if self.pipeline is None:
            return []
        feature_importances = (
            self.pipeline.stages[-2].featureImportances.toArray().tolist()
        )
        return list(zip((*self.numbers, *self.categories), feature_importances))


def _build_postprocessor(lower_bound: float, upper_bound: float) -> SQLTransformer:
    """Build a stage that rounds predictions and clips them to the given bounds."""
    rounded = f"round(prediction, {FORECAST_DECIMALS})"
    clipped = f"least(greatest({rounded}, double('{lower_bound!r}')), double('{upper_bound!r}'))"
    return SQLTransformer(statement=f"SELECT *, {clipped} AS predicted FROM __THIS__")


def _with_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    features = {
        f"{name}_text": coalesce(name, lit("(none)")) for name in categorical_cols
    }
    for name in numeric_cols:
        features[f"{name}_input"] = coalesce(
            finite_or_null(col(name).cast("double")), lit(MISSING_SENTINEL)
        )
    return df.withColumns(features)


def forecast_by_year(examples: DataFrame, years: Sequence[int]) -> DataFrame:
    """Forecast each year's months walk-forward, training only on targets before that year."""

    def forecast_year(year: int) -> DataFrame:
        model = ReturnModel.fit(examples, before=date(year - 1, 12, 1))
        with_year = examples.withColumn("year", F.year(add_months("month", 1)))
        forecasts = model.predict(with_year.where(col("year") == year))
        baseline = lit(model.mean_target).cast("double").alias("baseline")
        return forecasts.select(
            "year", "ticker", "month", "n_train", baseline, "actual", "predicted"
        )

    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        return stack(
            pool.map(
                inheritable_thread_target(examples.sparkSession)(forecast_year), years
            )
        )


def score_by_year(forecasts: DataFrame) -> DataFrame:
    """Compute model MAE, baseline MAE and mean monthly Spearman correlation per year."""
    ranked = forecasts
    for name in ("actual", "predicted"):
        ranked = with_descending_rank(
            ranked, f"{name}_rank", ["month"], name, average_ties=True
        )
    spearman = try_divide(
        covar_pop("actual_rank", "predicted_rank"),
        stddev_pop("actual_rank") * stddev_pop("predicted_rank"),
    )
    monthly_metrics = ranked.groupBy("year", "n_train", "month").agg(
        count("*").alias("n_test"),
        F.sum(F.abs(col("actual") - col("baseline"))).alias("baseline_error"),
        F.sum(F.abs(col("actual") - col("predicted"))).alias("model_error"),
        when(has_multiple_values("actual") & has_multiple_values("predicted"), spearman)
        .otherwise(0.0)
        .alias("spearman"),
    )
    n_test = F.sum("n_test")
    return monthly_metrics.groupBy("year", "n_train").agg(
        n_test.alias("n_test"),
        F.round(F.sum("baseline_error") / n_test, SCORE_DECIMALS).alias("baseline_mae"),
        F.round(F.sum("model_error") / n_test, SCORE_DECIMALS).alias("model_mae"),
        F.round(avg("spearman"), SCORE_DECIMALS).alias("rank_correlation"),
    )
