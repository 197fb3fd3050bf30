"""Tests for the standard queries on sample data, checked against reference SQL or their inputs."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from marketpanel.llm import queries, statements
from tests.comparison import assert_same_rows, sample_data

SAMPLE_DATASET = "sf0.001"


def texts():
    columns = pq.read_table(
        f"{sample_data(SAMPLE_DATASET)}/documents.parquet"
    ).to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_dedup, statements.EXACT_DUPLICATES_SQL),
        (queries.jaccard_join, statements.JACCARD_COMPONENTS_SQL),
        (queries.embedding_dedup, statements.COSINE_COMPONENTS_SQL),
    ],
    ids=["exact", "jaccard", "cosine"],
)
def test_query_matches_reference_sql(spark, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                f"{sample_data(SAMPLE_DATASET)}/{name}.parquet"
            ).to_table(name)
        assert_same_rows(
            query(spark, sample_data(SAMPLE_DATASET)),
            connection.sql(sql).to_arrow_table(),
        )


def test_token_digests_match_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(queries.standard_tokenizer())

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(
            hashlib.sha256(output.encode()).hexdigest() for output in outputs
        )

    actual = sorted(
        map(tuple, queries.bpe_round_trip(spark, sample_data(SAMPLE_DATASET)).collect())
    )
    assert actual == sorted(
        (doc_id, *compute_digests(text)) for doc_id, text in texts().items()
    )


def test_shards_preserve_document_text(spark):
    actual = sorted(
        row[:3]
        for row in queries.shuffled_shards(spark, sample_data(SAMPLE_DATASET)).collect()
    )
    encoded = sorted((doc_id, text.encode()) for doc_id, text in texts().items())
    assert actual == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    ]
