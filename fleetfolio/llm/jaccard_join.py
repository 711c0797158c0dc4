"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

Texts that match in a band of MinHash values form candidate pairs. Their signatures are compared incrementally, and
a pair is pruned once the posterior probability that it meets the threshold falls below a tolerance. The remaining
pairs are verified against their exact shingle sets. This is BayesLSH-Lite (Satuluri and Parthasarathy, 2012).

Pairs are never materialised as rows. LSH buckets with the same minimum node id (the *leader*) are grouped into a
*cell*, so a text is shuffled once per cell rather than once per band. Large cells are split into tiles of bounded
size. For each text in a tile, a task emits only its link count and one text from the same connected component.
"""

from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import accumulate
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetfolio.llm.batches import (
    Batches,
    group_indices,
    concat_ranges,
    split_text_batches,
)
from fleetfolio.llm.corpus import (
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    row_key,
    unique_column_name,
    join_findings,
)
from fleetfolio.llm.words import TokenizedTexts, mix64, hash_ngrams, rank_ngrams
from fleetfolio.operators.graphs import connected_components
from fleetfolio.operators.joins import lookup
from fleetfolio.sources.scratch import release_staged, stage

# MinHash values are truncated to 16 bits so that a band of four packs into one 64-bit integer.
_VALUES_PER_BAND = 4
_VALUES_PER_STEP = 32
_WORDS_PER_BLOCK = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `shingle_words`-word shingles have Jaccard similarity >= `threshold`.

    Texts are split on ASCII whitespace, with A-Z lower-cased. A text shorter than `shingle_words` is one shingle.
    `tolerance` bounds the LSH false negative rate, and is also the posterior below which a pair is pruned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.shingle_words > 0
        ):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and shingle_words be positive"
            )

    @property
    def bands(self) -> int:
        return ceil(log(self.tolerance) / log(1 - self.threshold**_VALUES_PER_BAND))

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(similarity >= threshold) under a uniform prior, for each match count from 0 to `n_compared`.

        The posterior is a beta distribution, whose upper tail is computed as the equivalent binomial lower tail.
        """
        n = n_compared + 1
        log_p = log(self.threshold)
        log_q = log(1 - self.threshold)
        log_pmf = (
            lgamma(n + 1)
            - lgamma(k + 1)
            - lgamma(n - k + 1)
            + k * log_p
            + (n - k) * log_q
            for k in range(n)
        )
        return list(accumulate(map(exp, log_pmf)))

    @cached_property
    def pruning_steps(self) -> list[tuple[slice, int]]:
        """The signature slice to compare at each step, and the minimum cumulative matches needed to keep a pair."""
        n_values = self.bands * _VALUES_PER_BAND
        steps = []
        for start in range(0, n_values, _VALUES_PER_STEP):
            end = min(start + _VALUES_PER_STEP, n_values)
            steps.append(
                (
                    slice(start, end),
                    sum(prob < self.tolerance for prob in self.posteriors(end)),
                )
            )
        return steps


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Link similar documents and cluster them into connected components.

    Adds `n_links` (the number of other similar documents, including exact duplicates), `n_copies` (the number with
    the same words, including itself), `class_size` (the cluster size), and `class_id` (the id of the cluster's first
    document). A task compares at most two blocks of about `block_size` texts at a time; this affects only performance.

    Documents are ordered by id, nulls first, with ties broken by text hash. Duplicate rows count as exact
    duplicates. Texts without words, including null and empty ones, are exact duplicates of each other and match
    nothing else. Texts are never truncated, and an empty input returns an empty result.
    """
    return join_findings(
        documents, _assign_clusters(documents, similarity, block_size).drop("is_first")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Keep the first document of each `cluster_near_duplicates` cluster, picking arbitrarily among duplicate rows."""
    key = unique_column_name(documents, "row")
    first_rows = (
        _assign_clusters(documents, similarity, block_size)
        .filter("is_first")
        .select(F.col("row").alias(key))
    )
    return (
        documents.withColumn(key, row_key())
        .join(first_rows, key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def _assign_clusters(
    documents: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the cluster columns for each distinct `row`. Exact duplicates collapse to one `node` before the join."""
    texts = select_keyed_texts(documents)
    signature_schema = (
        f"row {ROW_KEY_SCHEMA}, digest BINARY, words BIGINT, bands ARRAY<BIGINT>"
    )
    signatures = stage(
        texts.mapInArrow(
            partial(_compute_minhash_signatures, similarity), signature_schema
        )
    )
    deduplicated = signatures.groupBy("digest").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct("row", "words", "bands")).alias("first"),
    )
    nodes = stage(
        deduplicated.select(
            "digest",
            "n_copies",
            "first.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )
    members = stage(_get_cell_members(nodes))

    def join_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _join_tile(similarity, tile, key[1].as_py(), key[2].as_py())

    tiles = _build_tiles(members, nodes, texts, block_size).groupBy(
        "leader", "low_block", "high_block"
    )
    edges = stage(
        tiles.applyInArrow(join_tile, "node BIGINT, other BIGINT, links BIGINT")
    )
    node_stats = (
        edges.select("node", "links")
        .unionByName(
            connected_components(edges.select("node", "other")),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("component").alias("component"))
    )
    labelled = nodes.join(node_stats, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    clusters = labelled.groupBy("component").agg(
        F.min("row").alias("first"), F.sum("n_copies").alias("class_size")
    )
    clusters_by_digest = lookup(labelled.drop("row"), clusters, ["component"])
    results = lookup(
        signatures.select("row", "digest").distinct(), clusters_by_digest, ["digest"]
    ).select(
        "row",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        "n_copies",
        (F.zeroifnull("links") + F.col("n_copies") - 1).alias("n_links"),
        (F.col("row") == F.col("first")).alias("is_first"),
    )
    results = stage(results)
    release_staged(signatures, nodes, members, edges)
    return results


def _get_cell_members(nodes: DataFrame) -> DataFrame:
    """Return each `node` in each `leader`'s cell, with the bands in which the two share a bucket."""
    band_entries = nodes.select(
        "node", "words", F.posexplode("bands").alias("band", "value")
    )
    buckets = band_entries.groupBy("value", "band").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    collisions = lookup(
        band_entries,
        buckets.filter("size > 1").drop("size"),
        ["value", "band"],
        "inner",
    )
    return collisions.groupBy("leader", "node", "words").agg(
        F.collect_list("band").alias("led_bands")
    )


def _build_tiles(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, block_size: int
) -> DataFrame:
    """Hash-partition each cell into blocks, and replicate each member and its text to every block pair it is in."""
    n_blocks = F.greatest(F.count("*") / block_size, F.sum("words") / _WORDS_PER_BLOCK)
    cells = members.groupBy("leader").agg(
        F.least(F.ceil(n_blocks), F.count("*")).alias("blocks")
    )
    candidate_nodes = nodes.join(
        members.select("node").distinct(), "node", "left_semi"
    ).drop("digest", "words")
    nodes_with_text = (
        candidate_nodes.join(texts, "row").dropDuplicates(["row"]).drop("row")
    )
    replicated = lookup(
        lookup(members, cells, ["leader"]), nodes_with_text, ["node"]
    ).select(
        "*",
        F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block"),
    )
    low = F.least("block", "other_block")
    high = F.greatest("block", "other_block")
    return replicated.withColumns({"low_block": low, "high_block": high}).drop(
        "words", "blocks", "other_block"
    )


def _build_shingles(
    words: TokenizedTexts, values: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word `values` with short texts zero-padded, shingle start offsets, and each text's first shingle index."""
    padding = np.maximum(size - words.counts, 0)
    padded = np.insert(values, np.repeat(words.first + words.counts, padding), 0)
    counts = words.counts + padding - size + 1
    return (
        padded,
        concat_ranges(words.first + np.cumsum(padding) - padding, counts),
        np.cumsum(counts) - counts,
    )


def _compute_minhash_signatures(
    similarity: SimilarityConfig, batches: Batches
) -> Batches:
    multipliers = (
        mix64(
            np.arange(1, similarity.bands * _VALUES_PER_BAND + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"], lower=True)
        hashes = words.hashes()
        padded, starts, text_offsets = _build_shingles(
            words, hashes, similarity.shingle_words
        )
        shingles = hash_ngrams(padded, similarity.shingle_words)[starts].astype(
            np.uint32
        )
        signatures = np.empty((len(batch), len(multipliers)), np.uint16)
        permuted = np.empty_like(shingles)
        for i, multiplier in enumerate(multipliers):
            signatures[:, i] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), text_offsets
            )
        bands = pa.FixedSizeListArray.from_arrays(
            signatures.view(np.int64).ravel(), similarity.bands
        )
        digests = [
            xxh3_128_digest(word_hashes)
            for word_hashes in np.split(hashes, words.first[1:])
        ]
        yield pa.record_batch(
            {
                "row": batch["row"],
                "digest": digests,
                "words": words.counts,
                "bands": bands.cast(pa.list_(pa.int64())),
            }
        )


class ShingleSets:
    """Exact shingle sets, each stored as its symmetric difference (`deviations`) from the shingles most texts share.

    The symmetric difference of two sets equals that of their deviations. Near-duplicates have few deviations, so
    comparison cost scales with the size of the edits rather than the length of the texts.
    """

    def __init__(self, texts: pa.Array, size: int):
        words = TokenizedTexts(texts, lower=True)
        word_ids = words.strings().dictionary_encode().indices.to_numpy() + 1
        padded, starts, text_offsets = _build_shingles(words, word_ids, size)
        sets = [
            np.unique(ranks)
            for ranks in np.split(rank_ngrams(padded, starts, size), text_offsets[1:])
        ]
        majority_set = np.flatnonzero(2 * np.bincount(np.concatenate(sets)) > len(sets))
        self.deviations = [
            np.setxor1d(shingle_set, majority_set, assume_unique=True)
            for shingle_set in sets
        ]
        self._sizes, self._counts = (
            np.fromiter(map(len, arrays), np.int64)
            for arrays in (sets, self.deviations)
        )

        shingles = np.concatenate(self.deviations)
        self._deviants = group_indices(self._counts)[np.argsort(shingles)]
        self._deviant_counts = np.bincount(shingles)
        self._first_deviants = np.cumsum(self._deviant_counts) - self._deviant_counts

    def jaccard(self, text_idx: int, others: np.ndarray) -> np.ndarray:
        deviations = self.deviations[text_idx]
        postings = self._deviants[
            concat_ranges(
                self._first_deviants[deviations], self._deviant_counts[deviations]
            )
        ]
        n_diff = (
            len(deviations)
            + self._counts[others]
            - 2 * np.bincount(postings, minlength=len(self._sizes))[others]
        )
        n_common = (self._sizes[text_idx] + self._sizes[others] - n_diff) // 2
        return n_common / (n_common + n_diff)


def prune_candidates(
    similarity: SimilarityConfig,
    signatures: np.ndarray,
    text_idx: int,
    candidates: np.ndarray,
) -> np.ndarray:
    """Return the candidates whose MinHash `signatures` match that of `text_idx` well enough to pass every step."""
    matches = np.zeros(len(candidates), np.int64)
    for step, min_matches in similarity.pruning_steps:
        if not len(candidates):
            break
        matches += (signatures[candidates, step] == signatures[text_idx, step]).sum(
            axis=1
        )
        candidates = candidates[matches >= min_matches]
        matches = matches[matches >= min_matches]
    return candidates


def _join_tile(
    similarity: SimilarityConfig, tile: pa.Table, low_block: int, high_block: int
) -> pa.Table:
    """Find the links between two blocks of a cell. A pair is compared only in the cell of its first matching band."""
    nodes, n_copies, blocks = (
        tile[name].to_numpy() for name in ("node", "n_copies", "block")
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    cell_bands = tile["led_bands"].combine_chunks()
    is_cell_band = np.zeros(bands.shape, np.bool_)
    is_cell_band[
        cell_bands.value_parent_indices().to_numpy(), cell_bands.flatten().to_numpy()
    ] = True
    # Build the shingle sets lazily, as they are needed only if a pair survives pruning.
    get_shingle_sets = cache(
        lambda: ShingleSets(tile["text"].combine_chunks(), similarity.shingle_words)
    )

    n_links = np.zeros(len(tile), np.int64)
    components = nodes.copy()
    high_rows = np.flatnonzero(blocks == high_block)
    for text_idx in np.flatnonzero(blocks == low_block):
        others = (
            high_rows[high_rows > text_idx] if low_block == high_block else high_rows
        )
        band_matches = bands[others] == bands[text_idx]
        candidates = others[
            band_matches.any(axis=1)
            & is_cell_band[text_idx, band_matches.argmax(axis=1)]
        ]
        to_verify = prune_candidates(
            similarity, bands.view(np.uint16), text_idx, candidates
        )
        if len(to_verify):
            similar = to_verify[
                get_shingle_sets().jaccard(text_idx, to_verify) >= similarity.threshold
            ]
            n_links[text_idx] += n_copies[similar].sum()
            n_links[similar] += n_copies[text_idx]
            to_merge = np.unique(components[np.append(similar, text_idx)])
            components[np.isin(components, to_merge)] = to_merge[0]
    return pa.table({"node": nodes, "other": components, "links": n_links}).filter(
        n_links > 0
    )
