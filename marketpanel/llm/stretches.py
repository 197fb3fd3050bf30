"""Blocking keys for similar lines whose edits are scattered throughout the text.

A near-duplicate preserves substrings of the original between its edits. Each line is keyed by its
smallest substring hashes (bottom-k MinHash), so two lines select the same substrings regardless of
position. Shorter lines have less room between edits, so they use shorter substrings.

The shortest lines may preserve no distinctive substring. They are keyed by every variant within the
allowed number of deletions, and two similar lines always share such a deletion variant.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    concat,
    flatten,
    floor,
    lit,
    overlay,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

_SUBSTRINGS_PER_LINE = 24

# Each deletion multiplies the number of variants. These limits allow about a thousand per line.
_REMNANT_LENGTH, _REMNANT_EDITS = 19, 3

# Keyed by the maximum length of a pair's longer line. In long lines, substrings start at a word
# boundary or lie within one word, as in scripts without spaces. The regex skips over words that
# are too short to contain one.
_SUBSTRING_PATTERNS = {
    39: "(?=(.{8}))",
    79: "(?=(.{12}))",
    2**31 - 1: "(?=( .{15}|[^ ]{16}))(?: [^ ]{0,15}+(?= )|)",
}


def max_edit_distance(length: Column, similarity: float) -> Column:
    """Return the maximum edit distance `similarity` allows, given the longer line's `length`."""
    return floor(length * (1 - similarity) + 1e-9).cast("int")


def stretch_keys(line: Column, similarity: float) -> Column:
    """Return the distinct 64-bit blocking keys for a line of single-spaced words."""

    def max_edits(length: int) -> int:
        return int(length * (1 - similarity) + 1e-9)

    length = F.length(line)
    covered_length = max(
        n for n in range(_REMNANT_LENGTH + 1) if max_edits(n) <= _REMNANT_EDITS
    )
    variants = _deletion_variants(line, max_edit_distance(length, similarity))
    key_arrays = [
        when(length <= covered_length, _distinct_hashes(variants, covered_length))
    ]
    for max_length, pattern in _SUBSTRING_PATTERNS.items():
        padded = concat(lit(" "), line, lit(" "))
        substrings = regexp_extract_all(padded, lit(pattern), 1)
        min_hashes = F.slice(
            sort_array(_distinct_hashes(substrings, max_length)),
            1,
            _SUBSTRINGS_PER_LINE,
        )
        min_length = covered_length + 1 - max_edits(covered_length + 1)
        key_arrays.append(when(length.between(min_length, max_length), min_hashes))
        covered_length = max_length
    return concat(*(keys.otherwise(array()) for keys in key_arrays))


def _distinct_hashes(texts: Column, seed: int) -> Column:
    return array_distinct(transform(texts, lambda text: xxhash64(lit(seed), text)))


def _deletion_variants(line: Column, n_deletions: Column) -> Column:
    def get_single_deletions(text: Column) -> Column:
        # Deleting past the end keeps the original text in the results.
        positions = sequence(lit(1), F.length(text) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, lit(1)))

    def expand_variants(variants: Column, _: Column) -> Column:
        return array_distinct(flatten(transform(variants, get_single_deletions)))

    return aggregate(array_repeat(lit(0), n_deletions), array(line), expand_variants)
