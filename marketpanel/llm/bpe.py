"""Byte-pair encoding with a partitioned word cache, and decoding with a vocabulary lookup table.

A corpus has far fewer distinct words than total words, so each word is tokenized only once:

1. Documents are split into words and dictionary-encoded per block. Each block stores a list of its
   distinct words, and each document becomes an array of indices into that list.
2. The word lists are hash-partitioned by word. Each task holds one partition of the word cache,
   encodes words on a cache miss, and returns the token ids for every list.
3. The token ids are joined back to their blocks, where documents look them up by index.

Only the word lists and their token ids are shuffled, and each word appears at most once per block.

The tokenizer is loaded only on executors, because a process that loads one permanently retains
tens of megabytes.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    col,
    concat_ws,
    get,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marketpanel.llm.batches import Words, run_starts, slice_batches
from marketpanel.llm.staging import get_shuffle_partitions, stage, stage_bucketed
from marketpanel.llm.text import text_or_empty

BLOCK_BYTES = 48 << 20
TABLE_BYTES = 256 << 20
_ENTRY_OVERHEAD_BYTES = 128
_MOST_BLOCKS_PER_TASK = 1 << 24
_ROWS_PER_BATCH = 1000
# Pack several tokens per row for the vocabulary join, since a row costs more than a lookup.
_TOKENS_PER_ROW = 8
_SPACING_PROBE = " It's 12  words,\tsplit\r\nat\x0bwhite\x0cspace. "


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    *,
    block_bytes: int = BLOCK_BYTES,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Replace each document's `text` with its token `ids`. Null or empty text yields no ids.

    The ids match the `tokenizers` library's output with no added special tokens, truncation or
    padding. The tokenizer is read from a JSON file on the driver and must discard whitespace
    between words.

    Each task holds one shuffle partition of the word cache in memory. A cache partition that
    exceeds `table_bytes` is cleared, so some words are re-encoded, with identical results. Increase
    the number of shuffle partitions to avoid this.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    metadata = _read_tokenizer_metadata(docs_df.sparkSession, definition)
    if metadata.encodes_white_space:
        raise ValueError(
            f"{tokenizer_file} encodes white space, so its words are not independent"
        )
    id_type = np.min_scalar_type(metadata.largest_id)
    n_parts = get_shuffle_partitions(docs_df.sparkSession)

    texts_df = _nest_other_columns(
        docs_df.withColumn("text", text_or_empty()).drop("ids"), "text"
    )
    texts_df = texts_df.withColumn("text", make_valid_utf8("text"))
    split_df = texts_df.mapInArrow(
        partial(_split_blocks, block_bytes, n_parts),
        _build_output_schema(
            texts_df, "positions binary, part int, words string, block long"
        ),
    )
    blocks_df = stage_bucketed(split_df, "block")

    word_lists_df = blocks_df.where(col("part").isNotNull()).select(
        "block", "part", "words"
    )
    encoded_words_df = word_lists_df.repartitionById(n_parts, "part").mapInArrow(
        partial(_encode_words_with_cache, definition, id_type, table_bytes),
        "block long, part int, lengths binary, ids binary",
    )
    indexed_docs_df = blocks_df.where(col("part").isNull()).select(
        "block", "row", "positions"
    )
    cogrouped = indexed_docs_df.groupBy("block").cogroup(
        encoded_words_df.groupBy("block")
    )
    encoded_df = cogrouped.applyInArrow(
        partial(_assemble_token_ids, id_type),
        _build_output_schema(texts_df, "ids array<int>"),
    )
    return encoded_df.select("row.*", "ids")


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace each row's token `ids` with a `text` of space-separated tokens, including special ones.

    This matches the `tokenizers` library when no decoder is configured; tokenizers with a decoder
    are rejected. Unknown and null ids are skipped, and a null or empty array yields an empty string.

    The lookup table is bounded by the vocabulary size, so it is broadcast. Each row's tokens
    therefore stay contiguous and ordered, and can be concatenated without a shuffle.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if _read_tokenizer_metadata(encoded_df.sparkSession, definition).has_decoder:
        raise ValueError(
            f"{tokenizer_file} has a decoder, which a table of pieces cannot replace"
        )
    vocab_df = stage(_read_vocabulary(encoded_df.sparkSession, definition))

    offsets = range(_TOKENS_PER_ROW)
    starts = sequence(lit(0), zeroifnull(array_size("ids")), lit(_TOKENS_PER_ROW))
    chunks = transform(
        starts, lambda start: array(*(get("ids", start + n) for n in offsets))
    )
    nested_df = _nest_other_columns(encoded_df.drop("text"), "ids")
    tokens_df = nested_df.select("row", posexplode(chunks).alias("number", "run"))
    for n in offsets:
        lookup_df = broadcast(vocab_df.toDF(f"piece{n}", f"id{n}"))
        tokens_df = tokens_df.join(lookup_df, col("run")[n] == col(f"id{n}"), "left")
    pieces_df = tokens_df.select(
        when(col("number") == 0, col("row")).alias("row"),
        nullif(concat_ws(" ", *(f"piece{n}" for n in offsets)), lit("")).alias(
            "pieces"
        ),
    )
    return pieces_df.mapInArrow(
        _join_pieces, _build_output_schema(pieces_df, "text string")
    ).select("row.*", "text")


def _read_tokenizer_metadata(spark: SparkSession, definition: str) -> Row:
    """Return a tokenizer's `largest_id` and its `encodes_white_space` and `has_decoder` flags."""

    def extract_metadata(tokenizer: Tokenizer) -> dict[str, list]:
        text_ids, *ids_per_word = _encode_texts(
            tokenizer, [_SPACING_PROBE, *_SPACING_PROBE.split()]
        )
        return {
            "largest_id": [max(tokenizer.get_vocab().values())],
            "encodes_white_space": [
                text_ids != [token_id for ids in ids_per_word for token_id in ids]
            ],
            "has_decoder": [tokenizer.decoder is not None],
        }

    schema = "largest_id long, encodes_white_space boolean, has_decoder boolean"
    return _read_on_executor(spark, definition, extract_metadata, schema).collect()[0]


def _read_vocabulary(spark: SparkSession, definition: str) -> DataFrame:
    """Return a tokenizer's vocabulary as a DataFrame with `piece` and `id` columns."""

    def extract_vocabulary(tokenizer: Tokenizer) -> dict[str, list]:
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        return {"piece": list(vocabulary), "id": list(vocabulary.values())}

    vocab_df = _read_on_executor(
        spark, definition, extract_vocabulary, "piece string, id long"
    )
    return vocab_df.withColumn("id", col("id").cast("int"))


def _read_on_executor(
    spark: SparkSession,
    definition: str,
    read: Callable[[Tokenizer], dict[str, list]],
    schema: str,
) -> DataFrame:
    def read_tokenizer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.record_batch(read(_load_word_tokenizer(definition)))

    return spark.range(1, numPartitions=1).mapInArrow(read_tokenizer, schema)


def _load_word_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Encode texts one at a time, since the library's batch API would spawn its own threads."""
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def _nest_other_columns(df: DataFrame, name: str) -> DataFrame:
    """Nest all columns except `name` in a `row` struct to avoid name collisions."""
    nested_df = df.select(struct("*").alias("row"), name)
    return nested_df.withColumn("row", col("row").dropFields(name))


def _build_output_schema(df: DataFrame, columns: str) -> StructType:
    return StructType([df.schema["row"], *StructType.fromDDL(columns)]).toNullable()


def _split_blocks(
    block_bytes: int, n_parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, emit one row per document and one row per partition of its word list."""
    block_ids = count(TaskContext.get().partitionId() * _MOST_BLOCKS_PER_TASK)
    for block_id, texts in zip(block_ids, slice_batches(batches, block_bytes)):
        block = _split_block(texts, n_parts)
        block = block.append_column("block", pa.repeat(block_id, block.num_rows))
        yield from block.to_batches(_ROWS_PER_BATCH)


def _split_block(texts: pa.RecordBatch, n_parts: int) -> pa.Table:
    words = Words.concatenate(
        [Words.of(chunk["text"]) for chunk in slice_batches([texts])]
    )
    partition_ids = words.hashes() % np.uint64(n_parts)
    sort_order = np.argsort(partition_ids, kind="stable")
    positions = np.argsort(sort_order).astype(np.int32)[words.codes]
    documents = {
        "row": texts["row"],
        "positions": [
            positions[start:end].tobytes() for start, end in pairwise(words.offsets)
        ],
    }
    starts = run_starts(partition_ids[sort_order])
    words_by_partition = pa.ListArray.from_arrays(
        [*starts, len(partition_ids)], words.distinct.take(sort_order)
    )
    word_lists = {
        "part": partition_ids[sort_order[starts]].astype(np.int32),
        "words": pc.binary_join(words_by_partition, " "),
    }
    return pa.concat_tables(
        [pa.table(documents), pa.table(word_lists)], promote_options="default"
    )


class _WordCache:
    """Per-task cache of packed token ids for one hash partition of the corpus's words."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype, max_bytes: int):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._room = max_bytes
        self._ids: dict[str, bytes] = {}
        self._size = 0

    def look_up(self, words: list[str]) -> list[bytes]:
        """Return each word's packed token ids, encoding any words that are not cached."""
        if self._size > self._room:
            self._ids, self._size = {}, 0
        uncached_words = [word for word in words if word not in self._ids]
        for word, token_ids in zip(
            uncached_words, _encode_texts(self._tokenizer, uncached_words)
        ):
            self._ids[word] = packed = np.array(token_ids, self._id_type).tobytes()
            self._size += len(word) + len(packed) + _ENTRY_OVERHEAD_BYTES
        return [self._ids[word] for word in words]


def _encode_words_with_cache(
    definition: str,
    id_type: np.dtype,
    table_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Encode each word list into per-word token counts and concatenated token ids."""
    cache = _WordCache(_load_word_tokenizer(definition), id_type, table_bytes)
    for batch in batches:
        lengths, ids = [], []
        for word_list in batch["words"]:
            packed = cache.look_up(word_list.as_py().split(" "))
            lengths.append(
                (np.fromiter(map(len, packed), np.int32) // id_type.itemsize).tobytes()
            )
            ids.append(b"".join(packed))
        columns = {
            "block": batch["block"],
            "part": batch["part"],
            "lengths": lengths,
            "ids": ids,
        }
        yield pa.record_batch(columns)


def _assemble_token_ids(
    id_type: np.dtype, documents: pa.Table, answers: pa.Table
) -> pa.Table:
    answers = answers.sort_by("part")
    ends = _unpack_array(answers["lengths"], np.int32).cumsum()
    ids_per_word = pa.ListArray.from_arrays(
        np.r_[0, ends], _unpack_array(answers["ids"], id_type)
    )
    encoded_batches = []
    for batch in slice_batches(documents.to_batches(), column="positions"):
        gathered_ids = ids_per_word.take(_unpack_array(batch["positions"], np.int32))
        n_words = (
            pc.binary_length(batch["positions"]).to_numpy()
            // np.dtype(np.int32).itemsize
        )
        offsets = gathered_ids.offsets.take(np.r_[0, n_words.cumsum()])
        ids = pa.ListArray.from_arrays(offsets, gathered_ids.values.cast(pa.int32()))
        encoded_batches.append(pa.record_batch({"row": batch["row"], "ids": ids}))
    return pa.Table.from_batches(encoded_batches)


def _unpack_array(packed: pa.Array | pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's tokens, which start at a non-null `row` and may span batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        doc_starts = pc.indices_nonzero(batch["row"].is_valid())
        if len(doc_starts):
            last_start = doc_starts[-1].as_py()
            yield _build_text_batch([*pending, batch.slice(0, last_start)])
            batch, pending = batch.slice(last_start), []
        pending.append(batch)
    if pending:
        yield _build_text_batch(pending)


def _build_text_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    tokens = pa.concat_batches(batches)
    doc_starts = (
        pc.indices_nonzero(tokens["row"].is_valid()).to_numpy().astype(np.int64)
    )
    offsets = np.r_[doc_starts, tokens.num_rows]
    null_indices = pc.indices_nonzero(tokens["pieces"].is_null()).to_numpy()
    pieces = pa.ListArray.from_arrays(
        offsets - null_indices.searchsorted(offsets), tokens["pieces"].drop_null()
    )
    return pa.record_batch(
        {"row": tokens["row"].take(doc_starts), "text": pc.binary_join(pieces, " ")}
    )
