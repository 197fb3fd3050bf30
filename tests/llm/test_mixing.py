"""Tests for data mixing that compare sampled word counts with hand-computed targets."""

from collections import Counter, defaultdict

import pytest

from marketpanel.llm.mixing import DataMixture
from tests.llm.corpora import edge_case_rows
from tests.llm.results import count_rows


def source(name, first_id, n_docs):
    """Build document rows for one source, alternating between 5 and 15 words."""
    return [(first_id + n, "word " * (5 + n % 2 * 10), name) for n in range(n_docs)]


ROWS = (
    source("B", 0, 20)
    + source("a", 20, 600)
    + source("é", 620, 200)
    + source(None, 820, 180)
)


def test_caps_targets_and_redistributes_excess(documents):
    # 15,000 words are split by weights 3, 1, 2, 3. The first and last sources hit their caps
    # immediately and the third does after redistribution, which leaves 7,000 for the second.
    mix = DataMixture(
        documents(ROWS), (3, 1, 2), budget=1.5, max_passes=2, bucket_bits=4
    )
    report = mix.report().collect()
    sampled_words = defaultdict(int)
    for row in report:
        sampled_words[row.source] += row.taken
    assert {(row.source, row.source_size, row.target) for row in report} == {
        ("B", 200, 400.0),
        ("a", 6000, 7000.0),
        ("é", 2000, 4000.0),
        (None, 1800, 3600.0),
    }
    assert sampled_words == {
        "B": 400,
        "a": pytest.approx(7000, abs=7.5),
        "é": 4000,
        None: 3600,
    }
    assert all(
        row.copies in (1, 2) and row.taken == row.copies * row.size for row in report
    )
    assert count_rows(mix.documents(), "doc_id") == {
        (row.doc_id,): row.copies for row in report
    }


def test_smaller_budget_selects_subset_of_larger_budget(documents):
    mixes = (
        DataMixture(documents(ROWS), {"a": 2, None: 1}, budget=budget)
        for budget in (0.1, 0.3)
    )
    small, large = (count_rows(mix.documents(), "doc_id", "source") for mix in mixes)
    assert small < large and max(large.values()) == 1
    assert {name for _, name in large} == {"a", None}


def test_report_includes_all_edge_case_rows(documents):
    rows = edge_case_rows() + [(1, None, "wordless")]
    report_df = DataMixture(documents(rows), (1,), budget=5, max_passes=2).report()
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text, _ in rows]
    expected = Counter((doc_id, size, 2 * size) for doc_id, size in sizes)
    assert count_rows(report_df, "doc_id", "size", "taken") == expected


def test_handles_empty_input(documents):
    mix = DataMixture(documents([]), (1,))
    assert mix.report().collect() == mix.documents().collect() == []
