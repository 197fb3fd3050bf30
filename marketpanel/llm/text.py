"""Column expressions for document text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sha2,
    transform,
    trim,
    unhex,
)

# Unicode letters, combining marks and digits in any script.
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"

# Most runs are already a single space; skipping those avoids most replacements. Letters are ruled
# out first because they are the most common. The digit 𝟘, a UTF-16 surrogate pair, forces
# Java's lookbehind to step back by a whole code point.
_WHITE_SPACE_RUN = r"\s(?:\s+|(?<! ))"
_SEPARATOR_RUN = r"\P{L}(?<! (?=\p{L}))(?<![\p{M}\p{N}𝟘])[^\p{L}\p{M}\p{N}]*"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def text_key(text: Column) -> Column:
    """Return a 32-byte SHA-256 join key, to avoid shuffling the text itself."""
    return unhex(sha2(text, 256))


def word_count(text: Column) -> Column:
    """Count the tokens separated by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+")).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _WHITE_SPACE_RUN, " ")


def normalise_words(text: Column) -> Column:
    """Normalise text to lowercase, single-spaced words without punctuation."""
    return trim(regexp_replace(lower(text), _SEPARATOR_RUN, " "))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if used in a higher-order function."""
    return transform(array(value), body)[0]
