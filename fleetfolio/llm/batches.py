"""Split and combine Arrow batches into chunks of a known size to bound task memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")

Batches = Iterator[pa.RecordBatch]

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows, each holding at most `target_bytes` plus one text. Texts are never split."""
    if len(texts):
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
        yield from (
            slice(start, end)
            for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
        )


def split_text_batches(batches: Batches, target_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches so that each holds up to roughly `target_bytes` of `text`."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], target_bytes)
        )


def chunk_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], threshold: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each as soon as its total weight reaches `threshold`."""
    chunk, total_weight = [], 0
    for item in items:
        chunk.append(item)
        total_weight += weight_fn(item)
        if total_weight >= threshold:
            yield chunk
            chunk, total_weight = [], 0
    if chunk:
        yield chunk


def align_batches_to_groups(batches: Batches, key_col: str) -> Batches:
    """Realign batch boundaries so that no group spans batches. The input must be sorted by `key_col`."""
    buffer = []
    for batch in batches:
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or buffer and buffer[-1][key_col][-1] != batch[key_col][0]:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def group_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the lengths of consecutive groups."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group `values` into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )
