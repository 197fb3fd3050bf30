"""Detect email addresses, IP addresses, card numbers and phone numbers, with their offsets."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from marketpanel.llm.text import let


@dataclass(frozen=True)
class IdentifierKind:
    """An identifier type, with its candidate regex, validator and canonicalisation function."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    octet_pattern = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return forall(split(match, r"\."), lambda octet: octet.rlike(f"^{octet_pattern}$"))


def _is_card(match: Column) -> Column:
    luhn_doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = split(reverse(_extract_digits(match)), "").cast("array<int>")
    terms = transform(
        reversed_digits,
        lambda digit, i: when(i % 2 == 1, luhn_doubled[digit]).otherwise(digit),
    )
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(length(_extract_digits(match)).between(14, 19), passes_luhn).otherwise(
        False
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and avoid stack overflows when a text contains a very long run of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IDENTIFIER_KINDS = (
    IdentifierKind("email", _EMAIL_PATTERN, isnotnull, lower),
    IdentifierKind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip, lower
    ),
    IdentifierKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, _extract_digits),
    IdentifierKind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _extract_digits),
)


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Find the valid identifiers in rows of `key` and `text`, reported once per distinct key.

    Each output row has `kind` (an index into `IDENTIFIER_KINDS`), `start` and `end` (in code
    points), `entity` (a hash of the value) and `copies` (the text's row count). The candidates for
    each kind are its leftmost non-overlapping matches; invalid ones are dropped, not rescanned.
    """
    text = col("text")
    by_kind = [
        when(text.rlike(kind.pattern), split_on_matches(text, kind.pattern))
        for kind in IDENTIFIER_KINDS
    ]
    candidates = texts.where(text.rlike("[0-9@]"))
    candidates = candidates.select(
        "key", posexplode(array(*by_kind)).alias("kind", "cuts")
    )

    def hash_entity(match: Column) -> Column:
        canonical_values = [
            when(
                (col("kind") == kind_idx) & kind.is_valid(match), kind.canonical(match)
            )
            for kind_idx, kind in enumerate(IDENTIFIER_KINDS)
        ]
        return let(
            coalesce(*canonical_values),
            lambda v: when(v.isNotNull(), xxhash64("kind", v)),
        )

    def build_details(segment: Column) -> Column:
        return let(
            hash_entity(segment["match"]),
            lambda entity: when(entity.isNotNull(), struct(entity.alias("entity"))),
        )

    return locate_matches(candidates, build_details)


def split_on_matches(text: Column, pattern: str) -> Column:
    """Return an array of each regex `match` and, as `before`, the text since the previous match."""

    def zip_with_matches(gaps: Column) -> Column:
        n_matches = size(gaps) - 1
        matches = regexp_extract_all(text, lit(pattern), 0)
        return arrays_zip(F.slice(gaps, 1, n_matches), matches)

    segments = let(split(text, pattern), zip_with_matches)
    return segments.cast("array<struct<before: string, match: string>>")


def locate_matches(
    candidates: DataFrame, build_details: Callable[[Column], Column]
) -> DataFrame:
    """Compute each match's `start` and `end` offsets from a running sum of segment lengths.

    `candidates` has `key`, `kind` and `cuts`, the result of `split_on_matches`. `build_details`
    returns a struct of extra fields for a match, or null to drop it. Identical texts are
    deduplicated and counted in `copies`.
    """
    segment = col("cut")
    matches = candidates.select(
        "key", "kind", posexplode("cuts").alias("number", "cut")
    ).select(
        "key",
        "kind",
        "number",
        length(segment["before"]).alias("skipped"),
        length(segment["match"]).alias("length"),
        build_details(segment).alias("details"),
    )
    matches = matches.groupBy(*matches.columns).agg(count("*").alias("copies"))
    match_window = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(col("skipped") + col("length")).over(match_window)
    located = matches.withColumn("end", end).where(col("details").isNotNull())
    start = (col("end") - col("length")).alias("start")
    return located.select("key", "kind", start, "end", "copies", "details.*")
