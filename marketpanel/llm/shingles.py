"""Conversion of documents to sets of hashed word shingles."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketpanel.llm.batches import Words, to_list_array, sorted_distinct, slice_batches

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_shingles(
    texts: DataFrame, width: int, keep: Callable[[int], int]
) -> DataFrame:
    """Replace `text` with its shingle set's `size`, digest (`set_key`) and `shingles`.

    `shingles` holds the first `keep(size)` 64-bit shingle hashes in ascending order.
    """
    shingle_schema = StructType.fromDDL(
        "size long, set_key binary, shingles array<long>"
    )
    schema = StructType([*texts.drop("text").schema, *shingle_schema])
    return texts.mapInArrow(partial(_shingle_batches, width, keep), schema)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes, after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()[words.codes]

    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(word_hashes, np.repeat(words.offsets[1:], width - 1), 0)
    shingle_hashes = padded
    for offset in range(1, width):
        shingle_hashes = shingle_hashes[:-1] * _HASH_MULTIPLIER + padded[offset:]
    shingle_hashes = shingle_hashes.view(np.int64)

    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    ends = starts + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return [
        sorted_distinct(shingle_hashes[start:end]) for start, end in zip(starts, ends)
    ]


def _shingle_batches(
    width: int, keep: Callable[[int], int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sets = shingle_sets(batch["text"], width)
        passthrough_columns = {
            name: batch[name] for name in batch.schema.names if name != "text"
        }
        shingle_columns = {
            "size": [len(shingles) for shingles in sets],
            "set_key": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "shingles": to_list_array(
                [shingles[: keep(len(shingles))] for shingles in sets]
            ),
        }
        yield pa.record_batch(passthrough_columns | shingle_columns)
