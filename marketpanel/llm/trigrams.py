"""A trigram lower bound on the edit distance between long, repetitive lines.

Such lines share blocks with many unrelated lines, whose characters often match by chance, and edit
distance takes quadratic time in their length. However, they have few distinct character trigrams,
regardless of length. An edit changes at most three trigrams, so the edit distance is at least a
third of the number of trigrams that either line has and the other lacks (Ukkonen, 1992). Hash
collisions merge trigrams, which can only lower the bound.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    ceil,
    coalesce,
    get,
    greatest,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    octet_length,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    transform,
    when,
)

from marketpanel.llm.text import let

_NGRAM_SIZE = 3

# For shorter or less repetitive lines, direct comparison is cheaper than counting trigrams.
_LEAST_LENGTH, _LEAST_USES_PER_WORD = 150, 3


def is_repetitive(line: Column) -> Column:
    """Check whether a single-spaced line is long and repetitive enough for trigram filtering."""
    words = split(line, " ")
    repetitive = array_size(words) >= _LEAST_USES_PER_WORD * array_size(
        array_distinct(words)
    )
    return (octet_length(line) >= _LEAST_LENGTH) & repetitive


def trigram_counts(line: Column) -> Column:
    """Return a map from trigram hash to count. The line must contain at least one trigram."""
    trigrams = regexp_extract_all(line, lit(f"(?s)(?=(.{{{_NGRAM_SIZE}}}))."), 1)

    def count_hashes(hashes: Column) -> Column:
        def get_run_lengths(ends: Column) -> Column:
            return transform(
                ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0))
            )

        positions = sequence(lit(1), array_size(hashes))
        ends = F.filter(
            positions, lambda pos: ~get(hashes, pos).eqNullSafe(hashes[pos - 1])
        )
        return map_from_arrays(array_distinct(hashes), let(ends, get_run_lengths))

    return let(
        sort_array(transform(trigrams, lambda trigram: F.hash(trigram))), count_hashes
    )


def trigram_edit_lower_bound(left: Column, right: Column) -> Column:
    """Return the lower bound for two (`length`, `trigrams`) structs; null without trigrams."""

    def min_count(_: Column, n_left: Column, n_right: Column) -> Column:
        return (
            when(n_left <= n_right, n_left).when(n_right < n_left, n_right).otherwise(0)
        )

    counts = map_values(map_zip_with(left["trigrams"], right["trigrams"], min_count))
    n_shared = aggregate(counts, lit(0), lambda total, count: total + count)
    return ceil(
        (greatest(left["length"], right["length"]) - _NGRAM_SIZE + 1 - n_shared)
        / _NGRAM_SIZE
    )
