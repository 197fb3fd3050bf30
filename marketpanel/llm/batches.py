"""Helpers for processing Arrow batches on executors."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        codes = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(codes == pc.index(words.dictionary, "").as_py())
        return cls(
            words.dictionary,
            np.delete(codes, empty_indices),
            offsets - empty_indices.searchsorted(offsets),
        )

    @classmethod
    def concatenate(cls, chunks: Sequence["Words"]) -> "Words":
        """Merge chunks under one dictionary. Splitting texts in chunks uses far less memory."""
        merged = pa.concat_arrays(
            [chunk.distinct for chunk in chunks]
        ).dictionary_encode()
        end_offsets = np.cumsum([len(chunk.distinct) for chunk in chunks])
        code_maps = np.split(merged.indices.to_numpy(), end_offsets[:-1])
        codes = np.concatenate(
            [code_map[chunk.codes] for code_map, chunk in zip(code_maps, chunks)]
        )
        word_counts = np.concatenate(
            [[0], *(np.diff(chunk.offsets) for chunk in chunks)]
        )
        return cls(merged.dictionary, codes, word_counts.cumsum())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in `codes` to the index of its text."""
        return self.offsets.searchsorted(positions, side="right") - 1


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `target_bytes` of data in `column`.

    Python workers are reused across tasks, so unused Arrow pool memory is released after each batch.
    """
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        slice_starts = run_starts((lengths.cumsum() - lengths) // target_bytes)
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate values by sorting, which is several times faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def as_numpy(table: pa.Table | pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Convert columns to NumPy arrays. A list column becomes an array of arrays."""
    return [table[column].to_numpy(zero_copy_only=False) for column in columns]


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
