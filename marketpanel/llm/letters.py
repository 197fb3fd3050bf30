"""A lower bound on edit distance, based on per-line character counts.

An edit removes at most one character and inserts at most one, so the distance between two lines is
at least the number of characters either has that the other lacks. This holds for any set of counted
letters, with all others sharing one bucket, so the choice affects performance but never results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    replace,
    split,
    struct,
    substring,
)

from marketpanel.llm.text import let

_N_LETTERS = 24
_SAMPLE_LINES, _SAMPLE_LENGTH = 1000, 200


def find_frequent_letters(lines: DataFrame) -> list[str]:
    """Return the most frequent characters, in any script, from a sample of line prefixes."""
    prefixes = lines.select(substring("line", 1, _SAMPLE_LENGTH).alias("start"))
    letters = prefixes.limit(_SAMPLE_LINES).select(
        explode(split("start", "")).alias("letter")
    )
    frequencies = letters.where(F.length("letter") == 1).groupBy("letter").count()
    return [row.letter for row in frequencies.orderBy(desc("count")).take(_N_LETTERS)]


def letter_counts(line: Column, letters: Sequence[str]) -> Column:
    """Count the occurrences of each of `letters` in a line, as 16-bit integers.

    Any overflow is counted with the other characters, which preserves the bound. Each letter is
    removed from the line once counted, leaving less text to scan for the rarer ones.
    """

    def count_letter(acc: Column, letter: Column) -> Column:
        def update_state(remaining: Column) -> Column:
            removed_bytes = octet_length(acc["rest"]) - octet_length(remaining)
            count = least(removed_bytes / octet_length(letter), lit(2**15 - 1)).cast(
                "short"
            )
            counts = concat(acc["counts"], array(count))
            return struct(remaining.alias("rest"), counts.alias("counts"))

        return let(replace(acc["rest"], letter), update_state)

    initial_state = struct(
        line.alias("rest"), array().cast("array<short>").alias("counts")
    )
    return aggregate(
        lit(list(letters)).cast("array<string>"), initial_state, count_letter
    )["counts"]


def letter_count_fields(length: Column, counts: Column, n_letters: int) -> list[Column]:
    """Return a line's `letter_counts` and its count of other characters as struct fields.

    Non-nullable scalar fields are many times faster to compare than array elements.
    """
    bucket_counts = [counts[i] for i in range(n_letters)]
    bucket_counts.append(length - sum(bucket_counts))
    return [
        coalesce(count, lit(0)).alias(f"n{i}") for i, count in enumerate(bucket_counts)
    ]


def edit_distance_lower_bound(left: Column, right: Column, n_letters: int) -> Column:
    """Compute the lower bound from two structs of a line's `length` and `letter_count_fields`."""
    n_shared = sum(least(left[f"n{i}"], right[f"n{i}"]) for i in range(n_letters + 1))
    return greatest(left["length"], right["length"]) - n_shared
