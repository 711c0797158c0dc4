"""Exact substring deduplication using super-k-mer partitioning, a technique from genomic k-mer counting.

A window's *minimiser* is the minimum hash of its word n-grams, so identical windows share a minimiser.
Consecutive windows with the same minimiser form a *super-k-mer*, which is shuffled to that minimiser's bucket as
a single string. Each bucket counts its windows by sorting on the actual words. Hashes are used only for
partitioning, so collisions cannot affect the result.

Buckets emit the unique windows rather than the repeated ones. A unique window belongs to exactly one document, so
a passage is never used as a join key, however many documents share it.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.llm.batches import Batches, split_text_batches, align_batches_to_groups
from fleetfolio.llm.corpus import (
    ROW_KEY_SCHEMA,
    SPANS_SCHEMA,
    select_keyed_texts,
    make_text_udf,
    sanitise_text,
    join_findings,
)
from fleetfolio.llm.words import (
    TokenizedTexts,
    build_coverage_mask,
    hash_ngrams,
    rank_ngrams,
)
from fleetfolio.operators.joins import lookup
from fleetfolio.sources.scratch import stage

# The minimiser never changes in periodic text, so cap a super-k-mer at the number of windows that fit in a bit mask.
_MAX_RUN_LENGTH = 64

# A range of `windows` consecutive windows, starting at word `first` of the document `row`.
_WINDOW_RANGE_SCHEMA = f"row {ROW_KEY_SCHEMA}, first BIGINT, windows BIGINT"
# A super-k-mer assigned to a bucket, with bit masks of the windows `counted` there and those known to be `repeated`.
_ROUTED_SCHEMA = f"row {ROW_KEY_SCHEMA}, first BIGINT, text BINARY, bucket BIGINT, counted BIGINT, repeated BIGINT"


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, minimiser_words: int = 8, crowd: int = 1000
) -> DataFrame:
    """Remove from `text` every sequence of `window` consecutive words that occurs more than once in the input.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first and
    any within the same document. Adds `n_words`, `n_removed` and `removed_spans` (code point offsets into the input
    text). `crowd` is the skew threshold: a minimiser gets one bucket per `crowd` occurrences. Both `minimiser_words`
    and `crowd` affect only performance.

    Null, empty and short texts are unchanged, and long texts are never truncated. Ids may be null or non-unique.
    Duplicate rows count as repeats like any other. Empty input produces an empty result.
    """
    if window < 1 or minimiser_words < 1 or crowd < 1:
        raise ValueError("window, minimiser_words and crowd must be positive")
    sizes = {"window": window, "minimiser_words": min(minimiser_words, window)}
    minimiser_stats = _count_minimisers(select_keyed_texts(documents), sizes, crowd)
    singleton_ranges = minimiser_stats.filter("minimiser IS NULL").drop(
        "minimiser", "buckets"
    )
    hot_minimisers = minimiser_stats.filter("minimiser IS NOT NULL").select(
        "minimiser", "buckets"
    )

    super_kmers = select_keyed_texts(
        join_findings(
            documents.select("doc_id", "text"), _group_by_document(singleton_ranges)
        ),
        "unique",
    ).mapInArrow(
        partial(_pack_shared_super_kmers, **sizes),
        f"{_WINDOW_RANGE_SCHEMA}, minimiser BIGINT, text BINARY, copies BIGINT",
    )
    unique_in_buckets = (
        _assign_buckets(_deduplicate_strings(super_kmers), hot_minimisers, window)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_unique_windows, window=window), _WINDOW_RANGE_SCHEMA)
    )
    remove_repeats_udf = make_text_udf(
        partial(_remove_repeats, window=window),
        f"words BIGINT, count BIGINT, spans {SPANS_SCHEMA}, rest STRING",
    )

    def build_result(findings: Column) -> Column:
        cleaned = remove_repeats_udf(sanitise_text(), findings["unique"])
        return F.struct(
            F.coalesce(cleaned["rest"], "text").alias("text"),
            cleaned["words"].alias("n_words"),
            cleaned["count"].alias("n_removed"),
            cleaned["spans"].alias("removed_spans"),
        )

    return join_findings(
        documents,
        _group_by_document(singleton_ranges.unionByName(unique_in_buckets)),
        build_result,
    )


def _count_minimisers(texts: DataFrame, sizes: dict, skew_threshold: int) -> DataFrame:
    """Count minimisers before shuffling any text. Return the hot ones and the window range of each singleton.

    A singleton's range would be the only one in its bucket, so it is unique and can skip the shuffle. Its
    `minimiser` is null in the result.
    """
    super_kmers = texts.mapInArrow(
        partial(_list_minimisers, **sizes),
        f"{_WINDOW_RANGE_SCHEMA}, minimiser BIGINT, occurrences BIGINT",
    )
    counts = super_kmers.groupBy("minimiser").agg(
        F.sum("occurrences").alias("occurrences"),
        F.struct(
            F.min("row.doc_id").alias("doc_id"),
            F.min("row.text_hash").alias("text_hash"),
        ).alias("row"),
        F.min("first").alias("first"),
        F.min("windows").alias("windows"),
    )
    is_hot = F.col("occurrences") > skew_threshold
    singleton_or_hot = counts.filter((F.col("occurrences") == 1) | is_hot)
    minimiser = F.when(is_hot, F.col("minimiser"))
    num_buckets = F.ceil(F.col("occurrences") / skew_threshold)
    return stage(
        singleton_or_hot.select(
            "row",
            "first",
            "windows",
            minimiser.alias("minimiser"),
            num_buckets.alias("buckets"),
        )
    )


def _group_by_document(window_ranges: DataFrame) -> DataFrame:
    return window_ranges.groupBy("row").agg(
        F.collect_list(F.struct("first", "windows")).alias("unique")
    )


def _deduplicate_strings(super_kmers: DataFrame) -> DataFrame:
    """Deduplicate super-k-mers and count their copies. `row` and `first` are only valid, and needed, for a single copy."""
    return super_kmers.groupBy("minimiser", "text", "windows").agg(
        F.sum("copies").alias("copies"),
        F.struct(
            F.min("row.doc_id").alias("doc_id"),
            F.min("row.text_hash").alias("text_hash"),
        ).alias("row"),
        F.min("first").alias("first"),
    )


def _assign_buckets(
    super_kmers: DataFrame, hot_minimisers: DataFrame, window: int
) -> DataFrame:
    """Assign each super-k-mer to its minimiser's bucket, salting a hot minimiser's windows across several buckets."""
    joined = lookup(super_kmers, hot_minimisers, ["minimiser"])
    unsalted = joined.filter("buckets IS NULL").selectExpr(
        "row",
        "first",
        "text",
        "minimiser AS bucket",
        "-1L AS counted",
        "if(copies > 1, -1L, 0L) AS repeated",
    )
    return unsalted.unionByName(
        joined.filter("buckets > 1").mapInArrow(
            partial(_salt_windows, window=window), _ROUTED_SCHEMA
        )
    )


def _extract_super_kmers(
    words: TokenizedTexts, window: int, minimiser_words: int
) -> dict[str, np.ndarray]:
    """Return each super-k-mer's `first` word, `windows`, `minimiser` and that minimiser's `occurrences` (capped at 2)."""
    min_hashes = hash_ngrams(words.hashes(), minimiser_words)
    min_pos = np.arange(len(min_hashes), dtype=np.int32)
    width = window - minimiser_words + 1
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        min_pos = min_pos[:-step] + (min_hashes[step:] < min_hashes[:-step]) * (
            min_pos[step:] - min_pos[:-step]
        )
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered_width += step
    starts = words.window_starts(window)
    minimisers = min_hashes[starts]
    window_idx = np.arange(len(starts))
    is_run_start = (np.diff(words.text_numbers[starts], prepend=-1) > 0) | (
        minimisers != np.roll(minimisers, 1)
    )
    run_starts = np.flatnonzero(
        (window_idx - np.maximum.accumulate(window_idx * is_run_start))
        % _MAX_RUN_LENGTH
        == 0
    )
    first_words = starts[run_starts]
    window_counts = np.diff(run_starts, append=len(starts))
    occurrences = 1 + (min_pos[first_words] != min_pos[first_words + window_counts - 1])
    return {
        "first": first_words,
        "windows": window_counts,
        "minimiser": min_hashes[first_words].view(np.int64),
        "occurrences": occurrences,
    }


def _to_document_offsets(
    batch: pa.RecordBatch, words: TokenizedTexts, first_words: np.ndarray
) -> dict:
    """Convert batch-wide word indices to a document `row` key and a word offset within that document."""
    text_idx = words.text_numbers[first_words]
    return {
        "row": batch["row"].take(text_idx),
        "first": first_words - words.first[text_idx],
    }


def _to_batch_offsets(
    words: TokenizedTexts, window_ranges: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text window ranges into batch-wide start indices and window counts."""
    flat_ranges = window_ranges.flatten()
    text_idx = pc.list_parent_indices(window_ranges).to_numpy()
    return (
        words.first[text_idx] + flat_ranges.field("first").to_numpy(),
        flat_ranges.field("windows").to_numpy(),
    )


def _list_minimisers(batches: Batches, **sizes: int) -> Batches:
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        super_kmers = _extract_super_kmers(words, **sizes)
        yield pa.record_batch(
            {
                **_to_document_offsets(batch, words, super_kmers.pop("first")),
                **super_kmers,
            }
        )


def _pack_shared_super_kmers(
    batches: Batches, window: int, minimiser_words: int
) -> Batches:
    """Emit one string for each super-k-mer that the minimiser counts did not prove unique."""
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        super_kmers = _extract_super_kmers(words, window, minimiser_words)
        is_shared = ~np.isin(
            super_kmers["first"],
            _to_batch_offsets(words, batch["unique"])[0],
            kind="table",
        )
        first_words = super_kmers["first"][is_shared]
        window_counts = super_kmers["windows"][is_shared]
        yield pa.record_batch(
            {
                **_to_document_offsets(batch, words, first_words),
                "windows": window_counts,
                "minimiser": super_kmers["minimiser"][is_shared],
                "text": words.phrases(first_words, window_counts + window - 1),
                "copies": np.ones_like(first_words),
            }
        )


def _rank_windows(words: TokenizedTexts, starts: np.ndarray, window: int) -> np.ndarray:
    return rank_ngrams(
        words.strings().dictionary_encode().indices.to_numpy(), starts, window
    )


def _salt_windows(batches: Batches, window: int) -> Batches:
    """Salt windows across their minimiser's buckets by window hash, deduplicating them within each batch."""
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts = words.window_starts(window)
        ranks = _rank_windows(words, starts, window)
        is_repeated = (
            np.bincount(ranks, batch["copies"].to_numpy()[words.text_numbers[starts]])
            > 1
        )
        starts = starts[np.unique(ranks, return_index=True)[1]]
        text_idx = words.text_numbers[starts]
        salts = (
            hash_ngrams(words.hashes(), window)[starts].view(np.int64)
            % batch["buckets"].to_numpy()[text_idx]
        )
        salted_keys, key_idx = np.unique(
            salts * len(batch) + text_idx, return_inverse=True
        )
        window_bits, (counted_masks, repeated_masks) = 1 << (
            starts - words.first[text_idx]
        ), np.zeros((2, len(salted_keys)), np.int64)
        np.bitwise_or.at(counted_masks, key_idx, window_bits)
        np.bitwise_or.at(repeated_masks, key_idx, window_bits * is_repeated)
        salted_rows = batch.take(salted_keys % len(batch))
        bucket = salted_rows["minimiser"].to_numpy() + salted_keys // len(batch)
        passthrough_columns = {
            name: salted_rows[name] for name in ("row", "first", "text")
        }
        yield pa.record_batch(
            {
                **passthrough_columns,
                "bucket": bucket,
                "counted": counted_masks,
                "repeated": repeated_masks,
            }
        )


def _find_unique_windows(batches: Batches, window: int) -> Batches:
    """Sort the windows in each batch of complete buckets and emit the ranges of those that occur exactly once."""
    for batch in align_batches_to_groups(split_text_batches(batches), "bucket"):
        words = TokenizedTexts(batch["text"])
        starts = words.window_starts(window)
        text_idx = words.text_numbers[starts]
        is_counted, is_repeated = (
            (
                batch[mask_column].to_numpy()[text_idx]
                >> (starts - words.first[text_idx])
            )
            & 1
            == 1
            for mask_column in ("counted", "repeated")
        )
        ranks = _rank_windows(words, starts[is_counted], window)
        unique_starts = starts[is_counted][
            np.bincount(ranks, 1 + is_repeated[is_counted])[ranks] == 1
        ]
        text_idx = words.text_numbers[unique_starts]
        run_starts = np.flatnonzero(
            (np.diff(unique_starts, prepend=-2) > 1)
            | (np.diff(text_idx, prepend=-1) > 0)
        )
        offsets = _to_document_offsets(batch, words, unique_starts[run_starts])
        offsets["first"] += batch["first"].to_numpy()[text_idx[run_starts]]
        yield pa.record_batch(
            {**offsets, "windows": np.diff(run_starts, append=len(unique_starts))}
        )


def _remove_repeats(texts: pa.Array, unique: pa.ListArray, window: int) -> dict:
    words = TokenizedTexts(texts)
    starts = words.window_starts(window)
    repeated_starts = starts[
        ~build_coverage_mask(*_to_batch_offsets(words, unique), len(words))[starts]
    ]
    return {"words": words.counts, **words.cut(repeated_starts, window)}
