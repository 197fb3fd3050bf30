"""Detect licences in documents using the Dice coefficient of word bigrams.

A passage of `a` bigrams that shares `s` of them with a template of `b` scores 2s / (a + b),
counting duplicates. To meet a threshold `t`, both `s` and `a` must be at least b t / (2 - t), and
`a` at most b (2 - t) / t. These size bounds prune nearly every template for a document up front,
and limit the passages scored for the rest. Documents are scanned without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, replace, split, transform
from pyspark.sql.pandas.types import from_arrow_type

from marketpanel.llm.batches import Words, run_starts, slice_batches
from marketpanel.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from marketpanel.llm.text import normalise_words, text_or_empty

_EPSILON = 1e-9
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "dice": pa.float64(),
            "first_word": pa.int64(),
            "end_word": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    *,
    threshold: float = 0.8
) -> DataFrame:
    """Add a `licenses` column of passages, anywhere in the text, that score at least `threshold`.

    Texts and templates are compared in lowercase, without punctuation or line breaks, and with
    "licence" normalised to "license". Each match has a `license`, a `dice` score, and `first_word`
    and exclusive `end_word` offsets into the normalised text. Matches are ranked by Dice times
    shared bigrams, descending; ties go to the earlier passage, then the earlier template. A match
    that overlaps a higher-ranked one is dropped. Null and empty texts have no matches.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    catalogue = _Catalogue.of(docs.sparkSession, templates, threshold)

    @arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def match_licenses(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.array(
            [row for batch in batches for row in catalogue.scan(batch["text"])],
            _MATCHES_TYPE,
        )

    return docs.withColumn("licenses", match_licenses(_normalise_text(text_or_empty())))


def _normalise_text(text: Column) -> Column:
    return replace(normalise_words(text), lit("licenc"), lit("licens"))


@dataclass(frozen=True, order=True)
class _Match:
    """A template match. `weakness` is the negated ranking score, so the best match sorts first."""

    weakness: float
    first_word: int
    template: int
    end_word: int
    dice: float


@dataclass(frozen=True)
class _Catalogue:
    """A bigram index of the templates. `counts` and `is_key` have shape (bigrams, templates)."""

    licenses: list[str]
    words: pa.Array
    bigrams: np.ndarray
    counts: np.ndarray
    is_key: np.ndarray
    sizes: np.ndarray
    threshold: float

    @classmethod
    def of(
        cls, spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
    ) -> "_Catalogue":
        """Build the index, normalising templates in Spark to treat them exactly like documents."""
        template_texts = pa.table(
            {"texts": [[t.text, *t.key_phrases] for t in templates]}
        )
        tokenised = transform("texts", lambda text: split(_normalise_text(text), " "))
        template_texts = [
            row[0]
            for row in spark.createDataFrame(template_texts).select(tokenised).collect()
        ]
        if any(len(tokens) < 2 for texts in template_texts for tokens in texts):
            raise ValueError("every template and key phrase needs at least two words")

        vocab = sorted(
            {word for texts in template_texts for tokens in texts for word in tokens}
        )
        word_ids = {word: i for i, word in enumerate(vocab)}
        encoded = [
            [
                [word_ids[a] * len(vocab) + word_ids[b] for a, b in pairwise(text)]
                for text in texts
            ]
            for texts in template_texts
        ]
        bigrams = np.unique(
            [code for texts in encoded for text in texts for code in text]
        )
        counts = np.zeros((len(bigrams), len(templates)), np.int32)
        is_key = np.zeros(counts.shape, bool)
        for template_idx, (text, *phrases) in enumerate(encoded):
            counts[:, template_idx] = np.bincount(
                bigrams.searchsorted(text), minlength=len(bigrams)
            )
            for phrase in phrases:
                is_key[bigrams.searchsorted(phrase), template_idx] = True
        licenses = [template.license for template in templates]
        return cls(
            licenses, pa.array(vocab), bigrams, counts, is_key, counts.sum(0), threshold
        )

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """Return the licence matches for each normalised text."""
        words = Words.of(texts)
        word_ids = (
            pc.index_in(words.distinct, self.words)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        codes = (
            word_ids[positions].astype(np.int64) * len(self.words)
            + word_ids[positions + 1]
        )
        bigrams = self.bigrams[:-1].searchsorted(codes)
        row_idx = words.text_at(positions)
        is_valid = (self.bigrams[bigrams] == codes) & (
            positions + 1 < words.offsets[row_idx + 1]
        )
        row_idx = row_idx[is_valid]
        bigrams = bigrams[is_valid]
        positions = positions[is_valid] - words.offsets[row_idx]

        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for start, end in pairwise([*run_starts(row_idx), len(row_idx)]):
            matches[row_idx[start]] = self._best_matches(
                positions[start:end], bigrams[start:end]
            )
        return matches

    def _best_matches(self, positions: np.ndarray, bigrams: np.ndarray) -> list[dict]:
        unique_bigrams, counts = np.unique(bigrams, return_counts=True)
        max_overlap = np.minimum(self.counts[unique_bigrams], counts[:, None]).sum(
            axis=0
        )
        min_overlap = self.sizes * self.threshold / (2 - self.threshold) - _EPSILON
        candidates = np.flatnonzero(max_overlap >= min_overlap)
        matches = [
            m for idx in candidates for m in self._passages(idx, positions, bigrams)
        ]

        is_covered = np.zeros(positions[-1] + 2, bool)
        selected = []
        for match in sorted(matches):
            if not is_covered[match.first_word : match.end_word].any():
                is_covered[match.first_word : match.end_word] = True
                selected.append(
                    vars(match) | {"license": self.licenses[match.template]}
                )
        return selected

    def _passages(
        self, template_idx: int, positions: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[_Match]:
        """Yield the best passage starting at each shared bigram, if it meets the threshold."""
        size, max_counts = self.sizes[template_idx], self.counts[bigrams, template_idx]
        positions, bigrams, max_counts = (
            arr[max_counts > 0] for arr in (positions, bigrams, max_counts)
        )
        nth_previous = _find_previous_occurrence(bigrams, max_counts)
        previous = _find_previous_occurrence(bigrams, 1)
        is_key = self.is_key[bigrams, template_idx]
        n_keys = self.is_key[:, template_idx].sum()

        ratio = self.threshold / (2 - self.threshold)
        ends = positions.searchsorted(positions + size / ratio - 1 + _EPSILON)
        for start in np.flatnonzero(
            ends - np.arange(len(ends)) >= size * ratio - _EPSILON
        ):
            window = slice(start, ends[start])
            overlap = np.cumsum(nth_previous[window] < start)
            has_all_keys = (
                np.cumsum(is_key[window] & (previous[window] < start)) == n_keys
            )
            dice = (
                has_all_keys
                * 2
                * overlap
                / (positions[window] - positions[start] + 1 + size)
            )
            best_idx = dice.argmax()
            if dice[best_idx] >= self.threshold:
                end_word = positions[start + best_idx] + 2
                score = dice[best_idx] * overlap[best_idx]
                yield _Match(
                    -score, positions[start], template_idx, end_word, dice[best_idx]
                )


def _find_previous_occurrence(values: np.ndarray, lag: np.ndarray | int) -> np.ndarray:
    """Return the index of each value's `lag`-th previous occurrence, or -1 if there is none."""
    order = np.argsort(values, kind="stable")
    ranks = np.argsort(order) - lag
    previous_idx = order[ranks.clip(min=0)]
    return np.where((ranks >= 0) & (values[previous_idx] == values), previous_idx, -1)
