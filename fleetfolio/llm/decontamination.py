"""Detect and remove benchmark text in training documents using a broadcast hash set of benchmark n-grams."""

import string
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import evaluate_once
from fleetfolio.llm.batches import to_list_array
from fleetfolio.llm.corpus import (
    SPANS_SCHEMA,
    make_text_udf,
    sanitise_text,
    unique_column_name,
    with_fields,
)
from fleetfolio.llm.words import (
    ALPHANUMERIC_TABLE,
    HashSet,
    TokenizedTexts,
    hash_ngrams,
)
from fleetfolio.sources.scratch import release_staged, stage, stage_with_metrics

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Per-document state accumulated across scans. `hits` are matched word ranges, and `rest` is the text without them.
_SCAN_SCHEMA = (
    "hits ARRAY<STRUCT<first: BIGINT, size: BIGINT>>, item_ids ARRAY<BIGINT>, "
    f"words BIGINT, count BIGINT, spans {SPANS_SCHEMA}, rest STRING"
)
# Hash set overhead per n-gram, excluding the n-gram text.
_BYTES_PER_NGRAM = 32


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Find document spans that match `window` consecutive words of a `benchmark` item (`item_id`, `text`).

    Shorter items must match in full. Words are runs of digits, letters and non-ASCII characters, so matching
    ignores ASCII case, punctuation and whitespace. Hash matches are verified against the words to rule out collisions.
    Adds `n_words`, `n_hit` (words covered by any match), `contaminated`, the sorted `item_ids`, `hit_spans` in
    code points, and `clean_text` with those spans removed.

    Documents are not shuffled. If the n-grams exceed `broadcast_bytes`, they are hash-partitioned into shards of
    about that size and the documents are scanned once per shard. Sharding does not affect the result.

    Null and empty texts in either input have no words, and long texts are never truncated. An item with a null id
    still matches but is omitted from `item_ids`; duplicate ids are listed once. Each document row is processed
    independently, regardless of its id. An empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("window must be positive")
    index_bytes = F.sum(F.octet_length("ngram") + _BYTES_PER_NGRAM)
    ngrams, metrics = stage_with_metrics(
        extract_benchmark_ngrams(benchmark, window), bytes=index_bytes
    )
    num_shards = max(ceil((metrics["bytes"] or 0) / broadcast_bytes), 1)

    scan_col = unique_column_name(documents, "scan")
    df = documents.withColumn(scan_col, F.lit(None).cast(f"STRUCT<{_SCAN_SCHEMA}>"))
    prev_scan = F.col(scan_col)
    for shard in range(num_shards):
        index = _broadcast_index(
            ngrams.filter(
                F.pmod(F.xxhash64("ngram", "item_id"), F.lit(num_shards)) == shard
            )
        )
        scan = make_text_udf(partial(_scan, index, {}), _SCAN_SCHEMA)(
            sanitise_text(), prev_scan["hits"], prev_scan["item_ids"]
        )
        if shard < num_shards - 1:
            prev_df = df
            df = stage(df.withColumn(scan_col, scan.dropFields("spans", "rest")))
            index.unpersist()
            if shard:
                release_staged(prev_df)
    release_staged(ngrams)
    result = F.struct(
        scan["words"].alias("n_words"),
        scan["count"].alias("n_hit"),
        (scan["count"] > 0).alias("contaminated"),
        scan["item_ids"].alias("item_ids"),
        scan["spans"].alias("hit_spans"),
        F.coalesce(scan["rest"], "text").alias("clean_text"),
    )
    return with_fields(df, result).drop(scan_col)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, remove: str = "documents", **options
) -> DataFrame:
    """Drop contaminated rows (`remove="documents"`) or strip only the matched text (`remove="spans"`).

    No columns are added. See `find_contamination` for `options` and edge cases.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove is 'documents' or 'spans', not {remove!r}")
    annotated = find_contamination(
        documents.select("text", F.struct("*").alias("document")), benchmark, **options
    )
    if remove == "documents":
        return annotated.filter(~F.col("contaminated")).select("document.*")
    return annotated.select(
        F.col("document").withField("text", F.col("clean_text")).alias("cut")
    ).select("cut.*")


def extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct (`item_id`, `ngram`) pairs, with each n-gram's words normalised and joined by single spaces."""
    lowercased = F.translate(
        sanitise_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)
    items = benchmark.select(
        F.col("item_id").cast("long"), evaluate_once(words).alias("words")
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice("words", start, window))
    )
    return items.select("item_id", F.explode(ngrams).alias("ngram")).distinct()


def _broadcast_index(ngrams: DataFrame) -> Broadcast:
    """Broadcast an index sorted by `hash`, with one row per n-gram holding its `size` in words and its `item_ids`."""
    table = (
        ngrams.groupBy("ngram")
        .agg(F.collect_list("item_id").alias("item_ids"))
        .toArrow()
    )
    texts = table["ngram"].combine_chunks().cast(pa.binary())
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
    word_hashes = words.hashes()
    ngram_hashes = np.zeros(len(texts), np.uint64)
    for size in np.unique(words.counts):
        size_mask = words.counts == size
        ngram_hashes[size_mask] = hash_ngrams(word_hashes, size)[words.first[size_mask]]
    index = {
        "hash": ngram_hashes,
        "size": words.counts,
        "ngram": texts,
        "item_ids": table["item_ids"].combine_chunks(),
    }
    return ngrams.sparkSession.sparkContext.broadcast(
        pa.record_batch(index).sort_by("hash")
    )


def _find_ngram_matches(
    words: TokenizedTexts, index: pa.RecordBatch, hash_set: HashSet, sizes: np.ndarray
) -> np.ndarray:
    """Return a (2, num_matches) array with each match's starting word offset and its row number in `index`."""
    word_hashes = words.hashes()
    matches = [np.zeros((2, 0), np.int64)]
    for size in sizes:
        starts, index_rows = hash_set.find(hash_ngrams(word_hashes, size))
        is_exact_match = pc.equal(
            words.phrases(starts, np.full_like(starts, size)),
            index["ngram"].take(index_rows),
        )
        in_same_text = (
            words.text_numbers[starts] == words.text_numbers[starts + size - 1]
        )
        matches.append(
            np.stack([starts, index_rows])[
                :, is_exact_match.to_numpy(zero_copy_only=False) & in_same_text
            ]
        )
    return np.concatenate(matches, axis=1)


def _scan(
    shared: Broadcast,
    prepared: dict,
    texts: pa.Array,
    hits: pa.ListArray,
    item_ids: pa.ListArray,
) -> dict:
    """Match `texts` against the broadcast index shard `shared` and merge the hits with those of previous scans.

    `prepared` is a per-task cache of the lookup structures built from the index.
    """
    index = shared.value
    if not prepared:
        prepared.update(
            hash_set=HashSet(index["hash"].to_numpy()),
            sizes=index["size"].unique().to_numpy(),
        )
    words = TokenizedTexts(texts, ALPHANUMERIC_TABLE, lower=True)
    starts, index_rows = _find_ngram_matches(words, index, **prepared)
    text_indices = words.text_numbers[starts]
    prev_hits = hits.flatten()
    hit_text_indices, hit_starts, hit_sizes = _distinct_rows(
        (
            text_indices,
            starts - words.first[text_indices],
            index["size"].to_numpy()[index_rows],
        ),
        (
            pc.list_parent_indices(hits),
            prev_hits.field("first"),
            prev_hits.field("size"),
        ),
    )
    text_indices, index_rows = _distinct_rows((text_indices, index_rows))
    matched_item_ids = index["item_ids"].take(index_rows)
    item_text_indices, merged_item_ids = _distinct_rows(
        (
            text_indices[pc.list_parent_indices(matched_item_ids).to_numpy()],
            matched_item_ids.flatten(),
        ),
        (pc.list_parent_indices(item_ids), item_ids.flatten()),
    )
    merged_hits = pa.record_batch(
        {"first": hit_starts, "size": hit_sizes}
    ).to_struct_array()
    return {
        "hits": to_list_array(merged_hits, hit_text_indices, len(texts)),
        "item_ids": to_list_array(
            pa.array(merged_item_ids), item_text_indices, len(texts)
        ),
        "words": words.counts,
        **words.cut(words.first[hit_text_indices] + hit_starts, hit_sizes),
    }


def _distinct_rows(*tables: tuple) -> np.ndarray:
    """Union, deduplicate and sort the rows of `tables`, each given as a tuple of integer columns."""
    return np.unique(
        np.concatenate([np.stack(columns) for columns in tables], axis=1), axis=1
    )
