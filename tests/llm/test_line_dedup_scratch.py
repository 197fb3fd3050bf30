"""Tests that line deduplication keeps scratch disk usage low."""

from itertools import combinations

import pyarrow.parquet as pq

from marketpanel.llm import line_dedup
from marketpanel.sources import scratch


def test_staged_lines_are_compressed_and_block_files_are_deleted(
    documents, monkeypatch, tmp_path
):
    # These lines are synthetic test data.
    words = map("".join, combinations("abcdefghij", 2))
    rows = [
        (n, " ".join(["the"] * 8 + [word * 3] * 40), "a")
        for n, word in enumerate(words)
    ]
    columns_by_file = {}
    original_similar_lines = line_dedup.similar_lines

    def spy_similar_lines(*args):
        edges_df = original_similar_lines(*args)
        columns_by_file.update(
            {file: pq.read_schema(file).names for file in tmp_path.rglob("*.parquet")}
        )
        return edges_df

    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(line_dedup, "similar_lines", spy_similar_lines)
    deduped_df = line_dedup.dedup_lines(documents(rows))
    assert sorted(deduped_df.select("doc_id", "text", "source").collect()) == rows
    assert not any(
        {"block", "blocks"} & set(columns) for columns in columns_by_file.values()
    )
    line_files = [
        file for file, columns in columns_by_file.items() if "line" in columns
    ]
    assert len({file.parent for file in line_files}) == 1
    assert all(file.name.endswith(".zstd.parquet") for file in line_files)
