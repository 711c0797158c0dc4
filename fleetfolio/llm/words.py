"""Vectorised tokenisation of text batches: word offsets, hashes and windows as arrays, with no per-word Python objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from fleetfolio.llm.batches import to_list_array, group_indices, concat_ranges

# Translation tables marking word bytes: everything except ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_TABLE = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


class TokenizedTexts:
    """The words of non-null `texts`, indexed batch-wide. Text `i` has `counts[i]` words, starting at index `first[i]`."""

    def __init__(
        self,
        texts: pa.Array,
        word_byte_table: bytes = NON_SPACE_TABLE,
        lower: bool = False,
    ):
        self.texts = texts
        joined = b" ".join(
            [
                b"",
                *texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
                b" " * 8,
            ]
        )
        self.data = joined.lower() if lower else joined
        byte_lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.text_starts = np.cumsum(byte_lengths + 1) - byte_lengths
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first, append=len(self.starts))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return group_indices(self.counts)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices`, or all words by default, as a binary array."""
        offsets = self._edges if len(self) else np.zeros(1, np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(
            np.arange(0, 2 * len(self), 2) if indices is None else 2 * indices
        )

    def phrases(self, first_words: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each range with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(lengths)),
            self.strings(concat_ranges(first_words, lengths)),
        )
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )

    def eight_bytes(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Read the eight bytes at each offset as a little-endian unsigned integer."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[byte_offsets]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.eight_bytes(self.starts) & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunk_counts)
        offset = 8 * concat_ranges(np.ones_like(extra_chunk_counts), extra_chunk_counts)
        chunks = (
            self.eight_bytes(self.starts[word_idx] + offset)
            & LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(chunks + offset.view(np.uint64) * HASH_MULTIPLIER)
        )
        return mix64(hashes + lengths.view(np.uint64))

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every window of `size` words that lies within a single text."""
        return concat_ranges(self.first, np.maximum(self.counts - size + 1, 0))

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Convert inclusive word ranges to `start` and exclusive `end` code point offsets within their texts."""
        continuation_offsets = np.flatnonzero(np.frombuffer(self.data, np.int8) < -64)

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_offsets = to_code_point_offsets(self.text_starts)[
            self.text_numbers[first_words]
        ]
        return {
            "start": to_code_point_offsets(self.starts[first_words]) - text_offsets,
            "end": to_code_point_offsets(self.ends[last_words]) - text_offsets,
        }

    def cut(self, first_words: np.ndarray, lengths: np.ndarray | int) -> dict:
        """Remove possibly overlapping word ranges from the texts, preserving the characters around each range.

        Returns, per text, the `count` of removed words, their `spans`, and the remaining text as `rest`, which is
        null if nothing was removed.
        """
        removed_words = np.flatnonzero(
            build_coverage_mask(first_words, lengths, len(self))
        )
        text_idx = self.text_numbers[removed_words]
        is_span_start = (np.diff(removed_words, prepend=-2) > 1) | (
            np.diff(text_idx, prepend=-1) > 0
        )
        flat_spans = pa.record_batch(
            self.spans(
                removed_words[is_span_start], removed_words[np.roll(is_span_start, -1)]
            )
        ).to_struct_array()
        spans = to_list_array(flat_spans, text_idx[is_span_start], len(self.texts))
        remaining_texts = [None] * len(self.texts)
        for i in np.unique(text_idx[is_span_start]):
            text = self.texts[i].as_py()
            bounds = [
                0,
                *(offset for span in spans[i].as_py() for offset in span.values()),
                len(text),
            ]
            remaining_texts[i] = "".join(
                text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
            )
        return {
            "count": np.bincount(text_idx, minlength=len(self.texts)),
            "spans": spans,
            "rest": remaining_texts,
        }


def build_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any of the given ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete n-gram of `size` consecutive values."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, size):
        combined *= HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix64(combined)


def rank_ngrams(word_ids: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Dense-rank the n-grams of `size` word ids at `starts`. Only exactly equal n-grams share a rank."""
    windows = sliding_window_view(word_ids, size)[starts]
    return np.unique(
        windows.view(f"V{size * word_ids.itemsize}").ravel(), return_inverse=True
    )[1]


class HashSet:
    """Sorted 64-bit hashes, with a sparse prefilter on their leading bits that rejects most misses before the search."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = min(len(hashes).bit_length() + 6, 26)
        self._hashes = hashes
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(1 << prefix_bits, np.bool_)
        self._taken[hashes >> self._shift] = True

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into `queries` and indices into the set."""
        candidates = np.flatnonzero(
            self._taken[(queries >> self._shift).view(np.int64)]
        )
        match_starts = np.searchsorted(self._hashes, queries[candidates])
        match_counts = (
            np.searchsorted(self._hashes, queries[candidates], "right") - match_starts
        )
        return np.repeat(candidates, match_counts), concat_ranges(
            match_starts, match_counts
        )
