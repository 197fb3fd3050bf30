"""Tests for exact deduplication against a dictionary-based reference implementation."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from marketpanel.llm.exact_dedup import mark_exact_duplicates, sha256
from tests.llm.corpora import edge_case_rows
from tests.llm.results import count_rows

ROWS = [
    (1, "one  two\tthree", "a"),
    (2, "one two\r\n\x0b\x0cthree", "a"),
    (3, " one two three", "a"),
    (4, "One two three", "a"),
    (5, "one two three", "a"),
    (None, "one two three", "a"),
    *((doc_id, "a third of all rows", "b") for doc_id in range(100, 400)),
    *edge_case_rows(),
]


def reference_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize(
    "digest", [sha256, lambda text: length(text) % 2], ids=["sha", "1 bit"]
)
def test_groups_by_content_despite_hash_collisions(documents, digest):
    marked_df = mark_exact_duplicates(documents(ROWS), salts=2, digest=digest)
    actual = count_rows(marked_df, "doc_id", "keep_id", "group_size", "kept")
    assert actual == Counter(reference_dedup(ROWS))


def test_handles_empty_input(documents):
    assert (
        mark_exact_duplicates(documents([])).select("keep_id", "kept").collect() == []
    )
