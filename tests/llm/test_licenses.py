"""Tests for licence scanning on known licence texts and against brute-force Dice scores."""

import random
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from marketpanel.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from marketpanel.llm.licenses import scan_licenses
from tests.llm.corpora import replace_words, edge_case_rows, random_text
from tests.llm.results import get_physical_plan, count_rows


def scan(documents, texts, *args, **kwargs):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    scanned_df = scan_licenses(documents(rows), *args, **kwargs)
    return [row.licenses for row in scanned_df.orderBy("doc_id").collect()]


def test_detects_each_standard_template_embedded_in_text(documents):
    wrapper = textwrap.TextWrapper(30, break_long_words=False)
    license_texts = [
        wrapper.fill(template.text.upper()) for template in STANDARD_TEMPLATES
    ]
    actual = scan(
        documents,
        [
            f"{random_text(1, 40)} {text}\n{random_text(2, 40)}"
            for text in license_texts
        ],
    )
    for template, matches in zip(STANDARD_TEMPLATES, actual):
        assert [match[:3] for match in matches] == [(template.license, 1.0, 40)]


def test_classifies_modified_and_similar_license_texts(documents):
    mit_text = " ".join(STANDARD_TEMPLATES[0].text.split())
    cases = {
        replace_words(mit_text, 1, 10): ["MIT"],
        replace_words(mit_text, 1, 60): [],
        f"{random_text(1, 60_000)} released under the MIT licence": ["MIT"],
        "Released under the Other License.": [],
        "Licensed under the Apache License, Version 1.1": [],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "All rights reserved. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "all": [],
        "rights reserved": [],
    }
    actual = [
        [match.license for match in matches] for matches in scan(documents, cases)
    ]
    assert actual == list(cases.values())


def test_size_bounds_cause_no_false_negatives(documents):
    rng = random.Random(0)
    template = LicenseTemplate("made-up", "a b a b c d a c")
    template_bigrams = Counter(pairwise(template.text.split()))

    def dice(words):
        bigrams = Counter(pairwise(words))
        return (
            2
            * (bigrams & template_bigrams).total()
            / (bigrams.total() + template_bigrams.total())
        )

    texts = [rng.choices("abcdx", k=i % 40) for i in range(400)]
    actual = scan(documents, map(" ".join, texts), [template], threshold=0.6)
    for words, matches in zip(texts, actual):
        scores = [dice(words[i:j]) for i, j in combinations(range(len(words) + 1), 2)]
        assert bool(matches) == any(score >= 0.6 for score in scores)
        for match in matches:
            assert match.dice == pytest.approx(
                dice(words[match.first_word : match.end_word])
            )
    assert 20 < sum(map(bool, actual)) < 380


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["none", "odd"])
def test_preserves_rows_without_license(documents, rows):
    scanned_df = scan_licenses(documents(rows)).where("size(licenses) = 0")
    assert count_rows(scanned_df, "doc_id", "text", "source") == Counter(rows)
    assert "hashpartitioning" not in get_physical_plan(scanned_df)
