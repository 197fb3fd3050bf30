"""Tests that queries return the same rows under large-corpus plans that shuffle every join.

The name and email address are synthetic test data.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketpanel.llm import queries
from marketpanel.operators import joins
from tests.comparison import assert_same_rows, sample_data
from tests.llm.corpora import DOCUMENTS_SCHEMA, replace_words, random_text

BROADCAST_QUERIES = [
    queries.line_dedup,
    queries.jaccard_join,
    queries.personal_data,
    queries.source_mix,
    queries.toxicity_scores,
    queries.shuffled_shards,
    queries.exact_dedup,
]


@pytest.fixture
def corpus(spark, table, tmp_path):
    """Write the sample corpus plus a hot-key text, near duplicates and an identifying name."""
    rows = [(10_000 + n // 2, random_text(1, 60), "hot") for n in range(120)]
    rows += [
        (20_000 + n, replace_words(random_text(2, 200), n, 1), None) for n in range(10)
    ]
    rows += [
        (30_000 + n, f"{random_text(n, 30)} Quorvald qv@mail.example", "hot")
        for n in range(3, 6)
    ]
    sample_dir = sample_data("sf0.001")
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "source"
    )
    docs_df.union(table(DOCUMENTS_SCHEMA, rows).coalesce(2)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    queries.read_table(spark, sample_dir, "labels").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_results_are_independent_of_join_strategy_and_partitioning(
    spark, corpus, settings, monkeypatch
):
    def run_queries():
        with ThreadPoolExecutor(len(BROADCAST_QUERIES)) as pool:
            tables = pool.map(
                lambda query: query(spark, corpus).toArrow(), BROADCAST_QUERIES
            )
            return dict(zip(BROADCAST_QUERIES, tables))

    broadcast_results = run_queries()
    assert "term:" in "".join(
        broadcast_results[queries.personal_data]["spans"].to_pylist()
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.shuffle.partitions", "3")
    for query, shuffle_result in run_queries().items():
        assert_same_rows(shuffle_result, broadcast_results[query])
