"""Tests for the toxicity model: features against reference n-grams, and held-out accuracy.

The insults in the small corpora are nonsense words made up for the test.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketpanel.llm import queries
from marketpanel.llm.char_ngrams import extract_ngram_features
from marketpanel.llm.toxicity import ToxicityModel, TrainingConfig
from tests.comparison import sample_data
from tests.llm.corpora import edge_case_rows, random_text
from tests.llm.results import count_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def reference_ngrams(text):
    words = [f" {word.strip('.,!')} " for word in text.lower().split()]
    return {
        w[i : i + n] for w in words for n in range(3, 9) for i in range(len(w) - n + 1)
    }


def test_feature_overlap_matches_ngram_overlap():
    texts = [
        "",
        "...",
        "a",
        "Grünwald, grünlich!",
        "wald🙂 a f*ct",
        "unterwaldgrünlicher a a",
    ]
    row_indices, features = extract_ngram_features(pa.array(texts))
    feature_sets = [set(features[row_indices == index]) for index in range(len(texts))]
    assert [len(feature_set) for feature_set in feature_sets] == [
        len(reference_ngrams(text)) for text in texts
    ]
    for i, j in combinations(range(len(texts)), 2):
        assert len(feature_sets[i] & feature_sets[j]) == len(
            reference_ngrams(texts[i]) & reference_ngrams(texts[j])
        )


def test_detects_unseen_insult_variants_at_end_of_short_and_long_texts(
    documents, table
):
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    rows = [
        (n, random_text(n, 20) + f" snorfle{n % 7}" * toxic, "a") for n, toxic in labels
    ]
    labels += [
        (0, 0),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (5000, 1),
        (905, 0),
        (901, 0),
    ]
    model = ToxicityModel.train(
        documents(rows + edge_case_rows()),
        table(LABELS_SCHEMA, labels),
        TrainingConfig(sample_rows=200),
    )
    unseen = [
        (1, "You SNORFLER!", None),
        (2, random_text(2, 60_000) + " snorfles", "a"),
        *edge_case_rows(),
    ]
    scored = count_rows(
        model.classify(documents(unseen)), "doc_id", "score", "predicted"
    )
    assert scored.total() == len(unseen) and all(
        0 < score < 1 for _, score, _ in scored
    )
    assert {doc_id for doc_id, _, predicted in scored if predicted} == {1, 2}


def test_learns_rare_insults_in_large_vocabulary(documents, table):
    insults = [random_text(n, 5).replace(" ", "")[:14] for n in range(230)]
    common, rare = insults[:200], insults[200:]
    toxic_texts = common * 10 + rare * 7
    texts = toxic_texts + [random_text(1000 + n, 10) for n in range(3000)]
    labels = table(
        LABELS_SCHEMA, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    model = ToxicityModel.train(
        documents([(n, text, "a") for n, text in enumerate(texts)]), labels
    )
    unseen = [(1, text, "a") for text in rare] + [(2, random_text(999, 10), "a")]
    scored_df = model.classify(documents(unseen))
    assert count_rows(scored_df, "doc_id", "predicted") == {
        (1, 1): len(rare),
        (2, 0): 1,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "harmless", "a")]], ids=["no documents", "all clean"]
)
def test_scores_are_zero_without_toxic_training_examples(documents, table, rows):
    model = ToxicityModel.train(documents(rows), table(LABELS_SCHEMA, [(1, 0)]))
    assert [row.score for row in model.classify(documents(rows)).collect()] == [
        0
    ] * len(rows)


def test_precision_and_recall_on_held_out_labels(spark):
    data = sample_data("sf0.1")
    scored_df = queries.toxicity_scores(spark, data).where("held_out")
    labelled = scored_df.join(
        queries.read_table(spark, data, "labels"), "doc_id"
    ).toPandas()
    true_positives = np.sum(labelled.predicted & labelled.toxic)
    assert (
        true_positives >= 0.9 * labelled.predicted.sum()
        and true_positives >= 0.8 * labelled.toxic.sum()
    )
