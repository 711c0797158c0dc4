"""Pack tokenised documents into training sequences using best-fit decreasing (Ding et al., 2024).

Documents are hash-partitioned into pools of a few thousand. A pool is large enough to need almost no padding and
small enough to fit in task memory, and hashing mixes the sources. Only text is shuffled, and it is tokenised once.
"""

import os
from collections.abc import Sequence
from functools import partial
from itertools import groupby, islice, pairwise
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetfolio.llm.batches import (
    Batches,
    chunk_by_weight,
    group_indices,
    concat_ranges,
    split_text_batches,
)
from fleetfolio.llm.corpus import select_keyed_texts
from fleetfolio.llm.words import TokenizedTexts
from fleetfolio.session import get_shuffle_parallelism

TOKEN_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY"
# Fixed per-document overhead, so that empty documents also count towards the pool size.
_BYTES_PER_DOCUMENT = 64
# Limits the sort size per task and the work recomputed after an executor is lost.
_POOLS_PER_TASK = 64
# About 170 MB per Python worker.
_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 200


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    by_word: bool = False,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenise each text, append `end_id`, and pack the documents into sequences of at most `capacity` tokens.

    Only documents over `capacity` are split, into full sequences and one remainder. Returns one row per piece:
    `doc_id`, `start` and `length` within the document's `doc_tokens`, `sequence_id` and `offset`, and the `ids` as
    little-endian uint32 values. Sequence ids are unique and deterministic, but not consecutive.

    `tokenizer_file` is the path to a `tokenizers` definition on the driver. Set `by_word` if the tokenizer discards
    whitespace: workers then cache token ids per word, which is many times faster.

    A null or empty text produces only the end token. Every row is packed, including null ids and duplicate rows.
    Pieces of equal length are placed in id order. Other columns are ignored, and empty input returns an empty
    result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    total_bytes = documents.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + _BYTES_PER_DOCUMENT)
    ).first()[0]
    spark = documents.sparkSession
    num_pools = ceil((total_bytes or 1) / pool_bytes)
    shared = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )
    num_partitions = max(
        min(num_pools, get_shuffle_parallelism(spark)),
        ceil(num_pools / _POOLS_PER_TASK),
    )
    return (
        select_keyed_texts(documents)
        .withColumn("pool", F.pmod(F.xxhash64("row"), F.lit(num_pools)).cast("int"))
        .repartitionById(num_partitions, F.col("pool"))
        .sortWithinPartitions("pool", "row")
        .mapInArrow(
            partial(_pack_pools, shared, end_id, by_word, capacity, pool_bytes),
            _PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one training row per `sequence_id`, with its `ids`, unpadded `length` and `pieces`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    pad_length = F.when(F.bit_count("length") == 1, 0).otherwise(
        capacity - F.col("length")
    )
    padding = F.substring(
        F.lit(np.full(capacity, pad_id, TOKEN_DTYPE).tobytes()),
        1,
        (pad_length * TOKEN_DTYPE.itemsize).cast("int"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    piece_metadata = F.transform("pieces", lambda piece: piece.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "length",
        F.concat(ids, padding).alias("ids"),
        piece_metadata.alias("pieces"),
    )


class _CapacitySegmentTree:
    """Segment tree with one leaf per remaining capacity. Each node records whether its subtree has an open window."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._windows = [[] for _ in range(capacity)]

    def add(self, window: int, remaining: int) -> None:
        self._windows[remaining].append(window)
        node = self._leaves + remaining
        while node and not self._occupied[node]:
            self._occupied[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` and return it with its remaining capacity, or None if none fits."""
        node = self._leaves + length
        while not self._occupied[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        remaining = node - self._leaves
        window = self._windows[remaining].pop()
        self._occupied[node] = bool(self._windows[remaining])
        while node := node // 2:
            self._occupied[node] = (
                self._occupied[2 * node] or self._occupied[2 * node + 1]
            )
        return window, remaining


def best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, longest first, to its best-fit window, and return the windows and offsets."""
    windows, offsets = np.zeros((2, len(lengths)), np.int64)
    open_windows = _CapacitySegmentTree(capacity)
    num_windows = 0
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        window, remaining = open_windows.take_tightest(lengths[piece]) or (
            num_windows,
            capacity,
        )
        num_windows = max(num_windows, window + 1)
        windows[piece], offsets[piece] = window, capacity - remaining
        open_windows.add(window, remaining - lengths[piece])
    return windows, offsets


class _Encoder:
    """Encodes each text as a byte string of token ids, including the end token."""

    def __init__(self, definition: str, end_id: int, by_word: bool):
        # Disable tokenizer parallelism because each task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array(end_id, TOKEN_DTYPE).tobytes()
        self._by_word = by_word
        self._known = {}
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), np.bool_)
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [
                    token_id
                    for token, token_id in self._tokenizer.get_vocab().items()
                    if token.endswith(suffix)
                ]
            ] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [
            ids + self._end
            for ids in (self._word_by_word if self._by_word else self._text_by_text)(
                texts
            )
        ]

    def _text_by_text(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts(texts)
        dict_encoded = words.strings().dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        # Evict the newest cache entries first, since frequent words are cached early.
        while len(self._known) > _CACHED_WORDS:
            self._known.popitem()
        uncached_words = [
            word.decode() for word in distinct_words if word not in self._known
        ]
        for is_alpha, group in groupby(
            sorted(uncached_words, key=str.isalpha), str.isalpha
        ):
            while chunk := list(islice(group, _WORDS_PER_CALL)):
                self._learn(chunk, is_alpha)
        ids = pa.array(
            [self._known[word] for word in distinct_words], pa.binary()
        ).take(dict_encoded.indices)
        ids_by_text = pa.LargeListArray.from_arrays(
            np.append(words.first, len(words)), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _learn(self, words: list[str], is_alpha: bool) -> None:
        ids, ends = (is_alpha and self._as_one_text(words)) or self._as_separate_words(
            words
        )
        data = ids.tobytes()
        bounds = pairwise([0, *(ends * TOKEN_DTYPE.itemsize).tolist()])
        self._known.update(
            zip(map(str.encode, words), [data[start:end] for start, end in bounds])
        )

    def _as_separate_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokenised words and return the token ids and each word's end offset."""
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE), np.searchsorted(
            encoding.word_ids, np.arange(len(words)), "right"
        )

    def _as_one_text(self, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words without the cost of word tracking. Return None unless there is one end-of-word token each."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_DTYPE)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else None


def _split_by_pool(batches: Batches) -> Batches:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch["pool"].to_numpy())) + 1
        yield from (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )


def _pack_pools(
    shared: Broadcast,
    end_id: int,
    by_word: bool,
    capacity: int,
    pool_bytes: int,
    batches: Batches,
) -> Batches:
    # Workers keep broadcast values across tasks, so storing the encoder there reuses it and its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _Encoder(shared.value["definition"], end_id, by_word)
    encoder = shared.value["encoder"]
    for pool_id, pool_batches in groupby(
        _split_by_pool(split_text_batches(batches)),
        lambda batch: batch["pool"][0].as_py(),
    ):
        encoded_docs = (
            document
            for batch in pool_batches
            for document in zip(
                batch["row"].field("doc_id").to_pylist(), encoder.encode(batch["text"])
            )
        )
        # Duplicate rows hash to the same pool and can skew it, so oversized pools are packed in chunks.
        next_sequence_id = pool_id << 32
        for chunk in chunk_by_weight(
            encoded_docs,
            lambda document: len(document[1]) + _BYTES_PER_DOCUMENT,
            4 * pool_bytes,
        ):
            pieces = _pack_pool(*zip(*chunk), capacity, next_sequence_id)
            next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces


def _pack_pool(
    doc_ids: Sequence[int | None],
    token_ids: Sequence[bytes],
    capacity: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_counts = np.fromiter(map(len, token_ids), np.int64) // TOKEN_DTYPE.itemsize
    piece_counts = -(-token_counts // capacity)
    doc_index = group_indices(piece_counts)
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    length = np.minimum(token_counts[doc_index] - start, capacity)
    window, offset = best_fit_decreasing(length.tolist(), capacity)
    byte_ranges = zip(
        doc_index, start * TOKEN_DTYPE.itemsize, (start + length) * TOKEN_DTYPE.itemsize
    )
    pieces = {
        "doc_id": pa.array(doc_ids, pa.int64()).take(doc_index),
        "start": start,
        "length": length,
        "doc_tokens": token_counts[doc_index],
        "sequence_id": first_sequence_id + window,
        "offset": offset,
        "ids": [token_ids[index][begin:end] for index, begin, end in byte_ranges],
    }
    return pa.record_batch(pieces).take(np.lexsort((offset, window)))
