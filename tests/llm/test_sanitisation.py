"""Tests for PII sanitisation against reference regexes and hand-computed disclosure scores.

All names, addresses and numbers are synthetic test data.
"""

import random
import re
from collections import Counter

from marketpanel.llm.sanitisation import DisclosureRule, sanitise
from tests.llm.corpora import edge_case_rows, random_text
from tests.llm.results import count_rows


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}
FRAGMENTS = [
    *" .-+@_()\n🙂é",
    *(
        "ann@example.com",
        "b.c",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "+1 555 010 0000",
    ),
    *("41111111111114", "9"),
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifier_spans_match_reference_regexes(documents):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=i % 25)) for i in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4"]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    result = (
        sanitise(documents(rows), DisclosureRule(threshold=2))
        .select("doc_id", "spans")
        .collect()
    )
    actual = {doc_id: [tuple(span) for span in spans] for doc_id, spans in result}
    assert actual == {
        doc_id: reference_spans(text) for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_RULES
    )


def test_identifying_terms_are_generalised_or_redacted_in_all_documents(documents):
    # 3 of 100 documents contain the email. "Quillfield" and "Zyx" co-occur with it in 3 of their 4
    # and score 0.92. Only "Quillfield" has a common stem: "Zyx" has none and "violinist" a unique one.
    # "Solitary" co-occurs with an IP in two copies of one text and is smoothed to just under 0.9.
    cases = {
        "Zyx, violinist, Quillfield: ann@example.com": "[REMOVED], [REMOVED], qui*: [EMAIL]",
        "🙂 ANN@example.com Zyx violinist QUILLFIELD": "🙂 [EMAIL] [REMOVED] [REMOVED] qui*",
        "zyx﻿ ann@example.com the quillfield.": "[REMOVED]﻿ [EMAIL] the qui*.",
        "The road to Quillfield": "The road to qui*",
        "Solitary 10.0.0.1": "Solitary [IP]",
        "Write to zyx@example.org": "Write to [EMAIL]",
        "Both +41111111111114 at once": "Both [PHONE] at once",
    }
    texts = [*cases, "Solitary 10.0.0.1", *(f"the quiet {i}" for i in range(92))]
    result_df = sanitise(
        documents([(1, text, "a") for text in texts]), DisclosureRule(threshold=0.9)
    )
    assert count_rows(result_df.drop("spans"), "text") == Counter(
        (cases.get(t, t),) for t in texts
    )
    (spans,) = result_df.where("text LIKE 'The road%'").select("spans").first()
    assert spans == [("term", 12, 22)]


def test_cooccurrence_ignores_distance_between_term_and_entity(documents):
    filler = "the quiet road " * 20
    cases = {}
    for word in ("the", "quiet", "road"):
        body = f"{filler}{word}"
        cases[f"Zyx\n{body}\nann@example.com"] = f"[REMOVED]\n{body}\n[EMAIL]"
        cases[f"{word} 4111 1111 1111 1111, 12 Qov"] = f"{word} [CARD], 12 [REMOVED]"
    texts = [*cases, *(f"the quiet road 12, {i}" for i in range(94))]
    result_df = sanitise(documents([(1, text, "a") for text in texts]))
    assert count_rows(result_df.drop("spans"), "text") == Counter(
        (cases.get(t, t),) for t in texts
    )


def test_smooths_score_for_entity_in_single_distinct_text(documents):
    # Among 200 documents, 10 copies score 1 + log(10/11) / log(20) = 0.97 and one copy scores 0.87.
    cases = {
        "the Zyx ann@example.com": "the [REMOVED] [EMAIL]",
        "Qov bo@b.test": "Qov [EMAIL]",
    }
    texts = [
        *cases,
        *["the Zyx ann@example.com"] * 9,
        *(f"the quiet {n}" for n in range(189)),
    ]
    result_df = sanitise(documents([(1, text, "a") for text in texts]))
    assert count_rows(result_df.drop("spans"), "text") == Counter(
        (cases.get(t, t),) for t in texts
    )


def test_handles_edge_case_and_adversarial_texts(documents):
    long_text = random_text(1, 50_000)
    cases = {
        "1" * 200_000: "1" * 200_000,
        "1 " * 100_000: "1 " * 100_000,
        "a" * 200_000 + "@": "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000: "[EMAIL]",
        f"{long_text} 10.0.0.2": f"{long_text} [IP]",
        ", ".join(f"user{n}@example.com" for n in range(5000)): ", ".join(
            ["[EMAIL]"] * 5000
        ),
    }
    rows = edge_case_rows() + [(None, text, None) for text in cases]
    expected = Counter((doc_id, cases.get(text, text)) for doc_id, text, _ in rows)
    assert count_rows(sanitise(documents(rows)), "doc_id", "text") == expected


def test_handles_empty_input(documents):
    assert sanitise(documents([])).collect() == []
