"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

This is the method of Wang and Manning, "Baselines and Bigrams" (2012), with a logistic loss. Spark
computes each n-gram's document frequency per class over all labelled texts. The n-grams whose
frequencies differ significantly are selected as features, each scaled by its log-count ratio, and a
linear model is fitted on them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    log,
    make_valid_utf8,
    try_divide,
    zeroifnull,
)

from marketpanel.llm.batches import as_numpy, slice_batches
from marketpanel.llm.char_ngrams import N_FEATURES, extract_ngram_features
from marketpanel.llm.frames import bounded_sample
from marketpanel.llm.staging import stage
from marketpanel.llm.text import text_or_empty
from marketpanel.operators.joins import broadcast_if_small
from marketpanel.sources.scratch import release

_FEATURES_PER_RANGE = 1 << 14
_FIT_ITERATIONS = 300


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for feature selection and model fitting.

    An n-gram is selected if its absolute log-count ratio is at least `min_ratio` and its
    G statistic is at least `min_evidence` (by default, the 0.1% significance level). Only the hash
    space bounds the number of features. Counts cover all labelled texts, while the weights are
    fitted on a sample of at most `sample_rows`, with L1 and L2 regularization strength `penalty`.
    """

    min_ratio: float = 1.0
    min_evidence: float = 10.83
    sample_rows: int = 20_000
    penalty: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: log odds are `bias` plus the `weights` of the sorted `features` present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents whose `toxic` value in `labels` is 0 or 1.

        Labels with a null id, any other value or no matching document are ignored. Duplicate labels
        resolve to their maximum. If there are no toxic examples, every text scores 0.
        """
        valid = labels.where(
            col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
        )
        max_label = F.max(col("toxic").cast("int")).alias("toxic")
        labels = stage(valid.groupBy("doc_id").agg(max_label))
        sample = stage(bounded_sample(labels, "doc_id", config.sample_rows))
        texts = docs.select("doc_id", _valid_utf8_text().alias("text"))

        def join_texts(labels_df: DataFrame) -> DataFrame:
            return texts.join(broadcast_if_small(labels_df), "doc_id")

        features, ratios = _log_count_ratios(join_texts(labels), config)
        rows, columns, targets = _build_design_matrix(join_texts(sample), features)
        if not targets.any():
            return cls(features[:0], ratios[:0], -np.inf)
        weights, bias = _fit_logistic_regression(
            rows, columns, targets, ratios, config.penalty
        )
        return cls(features[weights > 0], (weights * ratios)[weights > 0], bias)

    def score(self) -> Column:
        """Return the probability that the `text` column is toxic, treating null as empty."""
        features = self.features
        weights = self.weights
        bias = self.bias

        def log_odds(texts: pa.Array, mask: np.ndarray) -> np.ndarray:
            rows, feature_ids = extract_ngram_features(texts, mask)
            return bias + np.bincount(
                rows, weights[features.searchsorted(feature_ids)], len(texts)
            )

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            mask = _feature_mask(features)
            slices = slice_batches([pa.record_batch({"text": texts})])
            return pa.array(
                _sigmoid(np.concatenate([log_odds(s["text"], mask) for s in slices]))
            )

        return probability(_valid_utf8_text())

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add `score` and `predicted`, which is 1 if the score is at least 0.5 and 0 otherwise."""
        scored = docs.withColumn("score", self.score())
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _valid_utf8_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(N_FEATURES, bool)
    mask[features] = True
    return mask


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_count_ratios(examples: DataFrame, config: TrainingConfig) -> list[np.ndarray]:
    """Return the selected features in ascending order, and their log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_partition_features, "first int, places binary, counts binary"
    )
    counts = partial_counts.groupBy("first").applyInArrow(
        _sum_range_counts, "feature long, in_clean long, in_toxic long"
    )
    counts = stage(counts)
    in_clean = col("in_clean")
    in_toxic = col("in_toxic")
    toxic_share = counts.agg(
        try_divide(F.sum(in_toxic), F.sum(in_clean + in_toxic))
    ).first()[0]
    if not toxic_share or toxic_share == 1:
        return [np.zeros(0, np.int64), np.zeros(0)]

    def g_test_term(observed: Column, expected_share: float) -> Column:
        return zeroifnull(
            observed * log(observed / (in_clean + in_toxic) / expected_share)
        )

    # Additive smoothing: one pseudocount, split by class share, shrinks rare n-grams' ratios to 0.
    ratio = log((in_toxic / toxic_share + 1) / (in_clean / (1 - toxic_share) + 1))
    g_stat = 2 * (
        g_test_term(in_toxic, toxic_share) + g_test_term(in_clean, 1 - toxic_share)
    )
    selected = counts.where(
        (F.abs(ratio) >= config.min_ratio) & (g_stat >= config.min_evidence)
    )
    ratios = selected.select("feature", ratio.alias("ratio")).toArrow()
    release(counts)
    return as_numpy(ratios.sort_by("feature"), "feature", "ratio")


def _count_partition_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's counts by feature and label, as one sparse row per feature range."""
    counts = np.zeros(2 * N_FEATURES, np.int32)
    for batch in slice_batches(batches):
        rows, features = extract_ngram_features(batch["text"])
        np.add.at(counts, 2 * features + batch["toxic"].to_numpy()[rows], np.int32(1))
    for range_idx, range_counts in enumerate(
        counts.reshape(-1, 2 * _FEATURES_PER_RANGE)
    ):
        if len(indices := np.flatnonzero(range_counts)):
            yield pa.record_batch(
                {
                    "first": pa.array([range_idx * _FEATURES_PER_RANGE], pa.int32()),
                    "places": [indices.astype(np.uint16).tobytes()],
                    "counts": [range_counts[indices].tobytes()],
                }
            )


def _sum_range_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(2 * _FEATURES_PER_RANGE, np.int64)
    for batch in batches:
        for indices, counts in zip(*as_numpy(batch, "places", "counts")):
            totals[np.frombuffer(indices, np.uint16)] += np.frombuffer(counts, np.int32)
    in_clean, in_toxic = totals.reshape(-1, 2).T
    features = key[0].as_py() + np.arange(_FEATURES_PER_RANGE)
    counts = pa.record_batch(
        {"feature": features, "in_clean": in_clean, "in_toxic": in_toxic}
    )
    yield counts.filter(in_clean + in_toxic > 0)


def _build_design_matrix(sample: DataFrame, features: np.ndarray) -> list[np.ndarray]:
    """Return the row and column indices of the sample's sparse design matrix, and its labels."""
    vectorized = sample.mapInArrow(
        partial(_extract_feature_indices, features),
        "doc_id long, toxic int, columns array<int>",
    )
    # Deduplicate by id so that repeated ids cannot push the sample over its size limit.
    examples = (
        vectorized.groupBy("doc_id", "toxic")
        .agg(F.max("columns").alias("columns"))
        .toArrow()
    )
    examples = examples.sort_by("doc_id")
    columns = examples["columns"].combine_chunks()
    rows = pc.list_parent_indices(columns)
    return [array.to_numpy() for array in (rows, columns.flatten(), examples["toxic"])]


def _extract_feature_indices(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    mask = _feature_mask(features)
    for batch in slice_batches(batches):
        rows, feature_ids = extract_ngram_features(batch["text"], mask)
        offsets = rows.searchsorted(np.arange(batch.num_rows + 1))
        columns = pa.ListArray.from_arrays(
            offsets, features.searchsorted(feature_ids).astype(np.int32)
        )
        doc_ids = batch["doc_id"].cast(pa.int64())
        yield pa.record_batch(
            {"doc_id": doc_ids, "toxic": batch["toxic"], "columns": columns}
        )


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    targets: np.ndarray,
    ratios: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression by accelerated proximal gradient descent; return (weights, bias).

    Weights are constrained to be non-negative, so the model can shrink a ratio but not flip its
    sign. The bias is stored as the last coefficient.
    """
    n_rows = len(targets)
    n_columns = len(ratios)
    abs_ratios = np.abs(ratios)
    row_norms = np.bincount(rows, abs_ratios[columns], n_rows) + 1
    column_bounds = np.bincount(columns, row_norms[rows], n_columns) * abs_ratios
    step_sizes = 1 / (np.append(column_bounds, row_norms.sum()) / 4 + penalty)

    coefs = lookahead = np.zeros(n_columns + 1)
    for step in range(_FIT_ITERATIONS):
        log_odds = (
            np.bincount(rows, (lookahead[:-1] * ratios)[columns], n_rows)
            + lookahead[-1]
        )
        errors = _sigmoid(log_odds) - targets
        grad = np.bincount(columns, errors[rows], n_columns) * ratios + penalty * (
            lookahead[:-1] + 1
        )
        updated = lookahead - step_sizes * np.append(grad, errors.sum())
        updated[:-1] = updated[:-1].clip(min=0)
        coefs, lookahead = updated, updated + step / (step + 3) * (updated - coefs)
    return coefs[:-1], float(coefs[-1])
