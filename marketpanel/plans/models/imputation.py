"""Impute missing sectors from business descriptions with a naive Bayes text classifier."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, isnotnull, isnull, lit, when

from marketpanel.operators.ordered import with_row_number
from marketpanel.sources.scratch import materialize

HOLD_OUT_EVERY = 5
# Lower values take precedence, so an adopted proposal never overrides a manual rule.
PROPOSAL_PRIORITY = 1000
# Number of hash buckets. Feature hashing bounds the model size without dropping any word.
N_TERMS = 1 << 20


def assign_roles(descriptions: DataFrame, known_sectors: DataFrame) -> DataFrame:
    """Add each ticker's `known_sector` and `role`: `train`, `test`, or `unknown` if unlabelled.

    Every fifth labelled ticker, sorted by symbol, is held out for testing.
    """
    labels = known_sectors.select(
        "sector", col("sector").alias("known_sector")
    ).distinct()
    tickers = materialize(descriptions.join(labels, "sector", "left").drop("sector"))
    labelled = tickers.where(isnotnull("known_sector")).select("ticker")
    numbered = with_row_number(labelled, "position", [], ["ticker"])
    role = (
        when(isnull("position"), "unknown")
        .when(col("position") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    roles = tickers.join(numbered, "ticker", "left").withColumn("role", role)
    return materialize(roles.drop("position"))


def predict_sectors(tickers: DataFrame) -> DataFrame:
    """Fit on the `summary` of the training tickers, and predict the sector of all others."""
    documents = tickers.fillna("", "summary")
    train_df = documents.where(documents.role == "train")
    inference_df = documents.where(documents.role != "train")
    sectors = sorted(
        row[0] for row in train_df.select("known_sector").distinct().collect()
    )
    sector_names = lit(sectors).cast("array<string>")

    if sectors:
        labelled = train_df.withColumn(
            "label", array_position(sector_names, col("known_sector")) - 1
        )
        scored = _build_classifier().fit(labelled).transform(inference_df)
    else:
        scored = inference_df.withColumn("prediction", lit(None))
    predicted = get(sector_names, col("prediction").cast("int")).alias(
        "predicted_sector"
    )
    return scored.select("ticker", "role", "known_sector", predicted)


def _build_classifier() -> Pipeline:
    """Build a naive Bayes pipeline over hashed terms.

    Only observed terms become features, because smoothing unused ones would favour large sectors.
    """
    terms = f"transform(words, word -> string(pmod(hash(word), {N_TERMS})))"
    stages = [
        RegexTokenizer(
            inputCol="summary", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
        ),
        # Append a placeholder term to every document so the vocabulary is never empty.
        SQLTransformer(
            statement=f"SELECT *, array_append({terms}, '') AS terms FROM __THIS__"
        ),
        # Binary term counts keep one long description from outweighing the rest.
        CountVectorizer(
            inputCol="terms", outputCol="features", binary=True, vocabSize=N_TERMS + 1
        ),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages)


def as_override_rules(predictions: DataFrame) -> DataFrame:
    """Convert the predictions for unlabelled tickers to sector override rules."""
    imputed = predictions.where(
        (col("role") == "unknown") & isnotnull("predicted_sector")
    )
    priority = lit(PROPOSAL_PRIORITY).alias("priority")
    return imputed.select("ticker", col("predicted_sector").alias("sector"), priority)
