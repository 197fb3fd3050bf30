"""Queries that run the corpus operators with standard settings on the tables in a folder.

Each query returns one row per document or vector. Large outputs, such as token ids or spans, are
reported as digests so that runs can be compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    transform,
)

from marketpanel.llm import bpe
from marketpanel.llm.embedding_dedup import mark_embedding_duplicates
from marketpanel.llm.exact_dedup import mark_exact_duplicates, sha256
from marketpanel.llm.identifiers import IDENTIFIER_KINDS
from marketpanel.llm.jaccard import JaccardJoin
from marketpanel.llm.licenses import scan_licenses
from marketpanel.llm.line_dedup import dedup_lines
from marketpanel.llm.mixing import DataMixture
from marketpanel.llm.sanitisation import TERM_KIND, sanitise
from marketpanel.llm.sharding import write_shards
from marketpanel.llm.text import text_or_empty
from marketpanel.llm.toxicity import ToxicityModel
from marketpanel.sources.scratch import create_scratch_folder

N_SHARDS = 8
TOKENIZER = "word_bpe_49k.json"


def bpe_round_trip(
    spark: SparkSession, data: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and token id and text digests."""
    tokenizer_file = tokenizer_file or standard_tokenizer()
    texts = read_table(spark, data, "documents").select("doc_id", "text")
    return round_trip_digests(bpe.encode(texts, tokenizer_file), tokenizer_file)


def license_scan(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's best licence match, if any, and all detected licences."""
    best_match = get("licenses", 0)
    license_names = array_sort(array_distinct(col("licenses")["license"]))
    return scan_licenses(read_table(spark, data, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        F.size("licenses").cast("long").alias("n_matches"),
        array_join(license_names, ",").alias("all_licenses"),
    )


def jaccard_join(spark: SparkSession, data: str) -> DataFrame:
    """Group the documents whose 5-word shingles have a Jaccard similarity of 0.75 or more."""
    return JaccardJoin(read_table(spark, data, "documents")).components()


def line_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's text with exact and near-duplicates of earlier lines removed."""
    size = octet_length(text_or_empty()).cast("long")
    docs = read_table(spark, data, "documents").select(
        "doc_id", "text", size.alias("size")
    )
    return dedup_lines(docs).select(
        "doc_id", "text", (col("size") - size).alias("bytes_removed")
    )


def shuffled_shards(
    spark: SparkSession, data: str, *, output: str | None = None
) -> DataFrame:
    """Shuffle the documents into eight shards and return a manifest of the written rows.

    `law` is the balancing criterion, here row count. With this criterion, adding a shard would move
    most rows, so `grown_shard` is null. `output` defaults to a scratch folder.
    """
    output = output or f"{create_scratch_folder(spark)}/shards"
    return write_shards(read_table(spark, data, "documents"), output, N_SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    marked = mark_exact_duplicates(read_table(spark, data, "documents"))
    digest = col("digest").alias("text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def embedding_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Group the vectors within each label that have a cosine similarity of 0.98 or more."""
    marked = mark_embedding_duplicates(read_table(spark, data, "embeddings"))
    return marked.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's sampled word count and source target under the standard mixture."""
    return standard_mix(read_table(spark, data, "documents")).report()


def personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's PII counts and the spans of its identifiers and sensitive terms."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(read_table(spark, data, "documents")).select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in IDENTIFIER_KINDS),
        sha256(format_spans(identifier_spans)).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = standard_toxicity_model(spark, data).classify(
        read_table(spark, data, "documents")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the `data` folder on any file system accessible to Spark."""
    return spark.read.parquet(f"{data}/{name}.parquet")


def standard_tokenizer() -> str:
    """Return the path of the standard tokenizer file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def standard_mix(docs: DataFrame) -> DataMixture:
    """Build a mixture with a 1.5x word budget, weights 3, 1, 2 and at most two passes."""
    return DataMixture(docs, (3, 1, 2), budget=1.5, max_passes=2)


def standard_toxicity_model(spark: SparkSession, data: str) -> ToxicityModel:
    """Train a model on the labelled documents, excluding a 20% holdout set for evaluation."""
    labels = read_table(spark, data, "labels").where(~_is_held_out())
    return ToxicityModel.train(read_table(spark, data, "documents"), labels)


def round_trip_digests(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace `ids` with `n_tokens`, `ids_sha256` and the decoded text's `decoded_sha256`."""
    digests = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": sha256(concat_ws(" ", col("ids").cast("array<string>"))),
    }
    decoded = bpe.decode(encoded.withColumns(digests), tokenizer_file)
    return decoded.withColumn("decoded_sha256", sha256(col("text"))).drop("text")


def _is_held_out() -> Column:
    """Check whether a document is in the holdout set. Null ids have no label, so they never are."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
