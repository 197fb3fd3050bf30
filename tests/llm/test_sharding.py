"""Tests for the external shuffle: completeness, shard balance, determinism and uniformity."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from marketpanel.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import edge_case_rows
from tests.llm.results import count_rows

ROWS = [
    *((n, f"text {n}", "a") for n in range(600)),
    *[(7, "repeated", "b")] * 300,
    *edge_case_rows(),
]


def test_writes_each_row_once_to_balanced_contiguous_shards(documents, tmp_path):
    written_df = write_shards(
        documents(ROWS), str(tmp_path / "shards"), 7, bucket_bytes=4000
    )
    assert count_rows(written_df, "doc_id", "text", "source") == Counter(ROWS)

    slot_counts = count_rows(written_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in slot_counts.elements())
    assert (
        set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert slot_counts == Counter(
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        assert (np.diff(pq.read_table(file, columns=["slot"])["slot"]) > 0).all()

    duplicates_per_shard = count_rows(written_df.where("text = 'repeated'"), "shard")
    assert (
        len(duplicates_per_shard) == 7
        and max(duplicates_per_shard.values()) < 2 * 300 / 7
    )
    numbered_docs = (
        written_df.where("text LIKE 'text %'").select("doc_id", "shard").toPandas()
    )
    assert abs(numbered_docs.corr().iloc[0, 1]) < 0.15


def test_shuffle_order_depends_on_seed_not_partitioning(documents):
    def shard_assignments(docs, seed):
        return count_rows(
            shuffle_into_shards(docs, 4, seed=seed), "doc_id", "shard", "slot"
        )

    baseline = shard_assignments(documents(ROWS[:200]), 1)
    assert shard_assignments(documents(ROWS[:200][::-1]).repartition(5), 1) == baseline
    assert len(shard_assignments(documents(ROWS[:200]), 2) & baseline) < 10


def test_writes_empty_corpus_and_rejects_existing_output_path(documents, tmp_path):
    assert write_shards(documents([]), str(tmp_path / "shards"), 3).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(documents([]), str(tmp_path / "shards"), 3)


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(24_000))
    assert (
        len(counts) == 24 and 880 < min(counts.values()) and max(counts.values()) < 1120
    )
