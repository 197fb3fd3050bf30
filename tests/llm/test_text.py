"""Tests for text normalisation against reference regular expressions."""

import random

import regex
from pyspark.sql.functions import col

from marketpanel.llm.text import normalise_words, collapse_whitespace

# Letters, marks, digits and separators, encoded as either one or two UTF-16 code units.
CHARACTERS = "aBé漢𠀀\u0301\U000e01007²𝟙   .,_\t\r\n\u00a0🙂"


def test_consecutive_separators_collapse_to_one_space(table):
    rng = random.Random(1)
    rows = [("".join(rng.choices(CHARACTERS, k=n % 12)),) for n in range(5000)]
    columns = normalise_words(col("text")), collapse_whitespace(col("text"))
    for text, normalised, collapsed in (
        table("text string", rows).select("text", *columns).collect()
    ):
        assert normalised == " ".join(
            regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        )
        assert collapsed == regex.sub(r"[ \t-\r]+", " ", text)
