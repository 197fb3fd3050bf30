"""Tests of BPE encoding and decoding against the tokenizers library run on whole texts."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat_ws
from tokenizers import Tokenizer

from marketpanel.llm import bpe
from marketpanel.llm.queries import standard_tokenizer
from tests.llm.corpora import edge_case_rows, random_text
from tests.llm.results import get_physical_plan, count_rows

EDGE_CASE_FRAGMENTS = [
    *"aZéß'İΣ.,1²\t\n\x0b\x1c\x85  ​́̌漢🙂 ",
    *("'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|", "가"),
]


def test_round_trip_matches_reference_across_blocks_and_batches(documents, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=n % 60)), "a")
        for n in range(300)
    ]
    rows += edge_case_rows()
    encoded = bpe.encode(documents(rows), standard_tokenizer(), block_bytes=2000)
    with_id_str = encoded.withColumn(
        "listed", concat_ws(" ", col("ids").cast("array<string>"))
    )
    decoded = bpe.decode(with_id_str, standard_tokenizer())

    reference = Tokenizer.from_file(standard_tokenizer())
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        expected[doc_id, " ".join(map(str, ids)), reference.decode(ids, False)] += 1
    assert count_rows(decoded, "doc_id", "listed", "text") == expected
    assert "Bucketed: true" in get_physical_plan(encoded)


def test_word_table_overflow_preserves_token_ids(documents):
    rows = [(n, random_text(n % 7, 50), "a") for n in range(60)]
    encoded = bpe.encode(
        documents(rows), standard_tokenizer(), block_bytes=1000, table_bytes=3000
    )
    reference = Tokenizer.from_file(standard_tokenizer())
    expected = {
        n: reference.encode(text, add_special_tokens=False).ids for n, text, _ in rows
    }
    assert dict(encoded.select("doc_id", "ids").collect()) == expected


def test_decode_skips_unknown_ids_and_does_not_shuffle(table):
    rows = [(1, [0, None, 10**6, 256, -1]), (2, []), (3, None), (None, [49407])]
    decoded = bpe.decode(
        table("doc_id long, ids array<int>", rows), standard_tokenizer()
    )
    expected = [(1, "! !</w>"), (2, ""), (3, ""), (None, "<|endoftext|>")]
    assert count_rows(decoded, "doc_id", "text") == Counter(expected)
    assert "partitioning" not in get_physical_plan(decoded)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, "a"), (2, " ", "a")]], ids=["none", "wordless"]
)
def test_round_trip_handles_empty_and_blank_corpora(documents, rows):
    decoded = bpe.decode(
        bpe.encode(documents(rows), standard_tokenizer()), standard_tokenizer()
    )
    assert count_rows(decoded, "doc_id", "text") == Counter(
        (row[0], "") for row in rows
    )


def test_rejects_tokenizer_that_encodes_whitespace(documents):
    byte_level_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(documents([]), byte_level_path)
    with pytest.raises(ValueError, match="decoder"):
        bpe.decode(documents([]), byte_level_path)


def test_tokenizer_is_loaded_only_on_executors(documents, monkeypatch):
    driver_pid = os.getpid()

    class ExecutorOnlyTokenizer:
        @staticmethod
        def from_str(tokenizer_json):
            if os.getpid() == driver_pid:
                raise AssertionError("the tokenizer was loaded outside a task")
            return Tokenizer.from_str(tokenizer_json)

    monkeypatch.setattr(bpe, "Tokenizer", ExecutorOnlyTokenizer)
    encoded = bpe.encode(documents([(1, "two words", "a")]), standard_tokenizer())
    decoded = bpe.decode(encoded, standard_tokenizer())
    assert count_rows(decoded, "doc_id", "text") == Counter([(1, "two</w> words</w>")])
