"""Extract hashed character n-gram features from text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketpanel.llm.batches import Words, sorted_distinct

FEATURE_BITS = 22
N_FEATURES = 1 << FEATURE_BITS
SHORTEST, LONGEST = 3, 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def extract_ngram_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature) pairs as two parallel arrays.

    Features are hashed character n-grams of length 3 to 8 within a word. Each word is lowercased,
    stripped of leading and trailing punctuation, and padded with a space on each side.
    `feature_mask` selects which features to return.
    """
    words = Words.of(texts)
    word_indices, features = _extract_word_features(words.distinct)
    if feature_mask is not None:
        is_selected = feature_mask[features]
        word_indices = word_indices[is_selected]
        features = features[is_selected]
    feature_counts = np.bincount(word_indices, minlength=len(words.distinct))

    positions = np.flatnonzero((feature_counts > 0)[words.codes])
    text_indices, codes = _distinct_pairs(
        words.text_at(positions), words.codes[positions], 32
    )
    repeats = feature_counts[codes]
    feature_indices = np.repeat(
        feature_counts.cumsum()[codes] - repeats.cumsum(), repeats
    )
    feature_indices += np.arange(len(feature_indices))
    return _distinct_pairs(
        np.repeat(text_indices, repeats), features[feature_indices], FEATURE_BITS
    )


def _extract_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, feature) pairs as two parallel arrays, ordered by word index."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(words), r"^\pP+|\pP+$", "")
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(normalized)], normalized), " "
    )[0].as_py()
    code_points = np.frombuffer(
        f" {joined}{' ' * LONGEST}".encode("utf-32-le"), np.uint32
    )

    # An n-gram starts at the space before a word or at any of its characters.
    n_starts = pc.utf8_length(normalized).to_numpy().astype(np.int64) + 1
    word_indices = np.repeat(np.arange(len(normalized), dtype=np.int32), n_starts)
    max_lengths = n_starts.cumsum()[word_indices] + 1 - np.arange(len(word_indices))

    hashes = np.zeros(len(word_indices), np.uint64)
    features = np.empty((len(word_indices), LONGEST - SHORTEST + 1), np.int32)
    for length in range(1, LONGEST + 1):
        hashes = (
            hashes + code_points[length - 1 :][: len(word_indices)]
        ) * _HASH_MULTIPLIER
        if length >= SHORTEST:
            features[:, length - SHORTEST] = hashes >> np.uint64(64 - FEATURE_BITS)
        hashes ^= hashes >> np.uint64(32)
    within_word = max_lengths[:, None] >= np.arange(SHORTEST, LONGEST + 1)
    return np.repeat(word_indices, within_word.sum(axis=1)), features[within_word]


def _distinct_pairs(
    high: np.ndarray, low: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    packed = sorted_distinct(high << bits | low)
    return packed >> bits, packed & ((1 << bits) - 1)
