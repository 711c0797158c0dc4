"""Score documents with a recurrent language model trained on the whole corpus.

The most frequent words each have their own network symbol. Every other word is predicted in two steps: the network
predicts its *shape* (a hash bucket of its prefix and trailing punctuation), and word counts give its probability
within that shape. This keeps the network small while still assigning every word in the corpus its own probability.

The word count table grows with the corpus, so only a bounded number of the most frequent words is broadcast. Counts
for rare words are looked up with a join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.llm.adam import Adam
from fleetfolio.llm.batches import (
    Batches,
    to_list_array,
    chunk_by_weight,
    split_text_batches,
)
from fleetfolio.llm.corpus import (
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    sanitise_text,
    join_findings,
)
from fleetfolio.llm.gru import END_SYMBOL, Weights, init_weights, log_likelihoods, train
from fleetfolio.llm.words import LOW_BYTE_MASKS, TokenizedTexts, mix64
from fleetfolio.operators.joins import lookup
from fleetfolio.sources.scratch import stage

_TEXT_BYTES = 4 << 20
_WORDS_PER_COUNT_CHUNK = 600_000
# Averaging replicas that each saw fewer tokens than this gives a worse model than training one replica on them all.
_TOKENS_PER_REPLICA = 200_000
_TOKENS_PER_TRAINING_CHUNK = 500_000
_TOKENS_PER_SCORING_CHUNK = 6_000_000
_WINDOWS_PER_LANE = 96


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model and training settings. Of the `classes` * `class_size` symbols, `shapes` are reserved for rarer words.

    Training runs `passes` passes over disjoint subsets of the documents, each twice the size of the previous one,
    with backpropagation truncated to `steps` tokens. Counts are broadcast for at most `broadcast_words` words.
    """

    width: int = 16
    classes: int = 32
    class_size: int = 48
    shapes: int = 512
    steps: int = 16
    passes: int = 4
    learning_rate: float = 0.025
    broadcast_words: int = 200_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.shapes < self.symbols - 1
            or self.broadcast_words < self.symbols
            or self.passes < 1
        ):
            raise ValueError(
                "there must be shapes, more symbols than shapes, no fewer broadcast words, and a pass"
            )

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with the total (`tokens`) and distinct (`types`) token counts of its training corpus.

    `counts` holds every training `word` with its `count`. `vocabulary` holds the most frequent `words` and their
    `counts`, the `symbols` of the top-ranked ones, and each shape's symbol and log normalising constant.
    """

    weights: Weights
    vocabulary: dict
    counts: DataFrame
    tokens: int
    types: int


def train_language_model(
    documents: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count and train on all tokens. A text's tokens are its words, with A-Z lower-cased, and one end token.

    In each pass, every task trains a model replica on its own partition, and the replicas are averaged, weighted by
    token count. The weights therefore depend slightly on the input partitioning; the counts do not.

    A null or empty text contributes only its end token, and duplicate rows are each counted. With an empty input,
    the network stays untrained and all counts are zero.
    """
    texts = documents.select(sanitise_text().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_words, config.shapes), "word BINARY, shape BIGINT, count BIGINT"
    )
    counts = stage(
        partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))
    )
    vocabulary, symbol_counts, n_types = _build_vocabulary(counts, config)

    weights = init_weights(symbol_counts, config.classes, config.width)
    n_tokens = int(symbol_counts.sum())
    n_shards = 2**config.passes - 1
    shard = F.pmod(F.xxhash64("text"), F.lit(n_shards)) + 1
    for pass_idx in range(config.passes):
        pass_texts = documents.filter(F.shiftright(shard, pass_idx) == 1).select(
            sanitise_text().alias("text")
        )
        max_replicas = 1 + n_tokens * 2**pass_idx // (n_shards * _TOKENS_PER_REPLICA)
        rate = config.learning_rate / 1.5**pass_idx
        weights = _train_and_average(
            pass_texts.coalesce(max_replicas), weights, vocabulary, config.steps, rate
        )
    return LanguageModel(weights, vocabulary, counts, n_tokens, n_types)


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `score`, the log10 probability of each full text under the model, and its `perplexity`.

    Also adds `n_tokens`, `n_known` (tokens seen in training), and `base_score`, the log10 probability under a unigram
    baseline with add-one smoothing. The baseline reserves one count for all unseen words; the model, one per shape.

    A null or empty text is scored as just its end token. The hidden state is carried through texts of any length.
    Ids may be null or non-unique, duplicate rows get the same score, and an empty input returns an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(
        (model.weights, model.vocabulary)
    )
    schema = f"row {ROW_KEY_SCHEMA}, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, score DOUBLE, rare ARRAY<BINARY>"
    scored = select_keyed_texts(documents).mapInArrow(
        partial(_score_texts, shared), schema
    )
    scored = stage(scored.withColumn("serial", F.monotonically_increasing_id()))

    rare = scored.select("serial", F.explode("rare").alias("word"))
    rare = lookup(
        rare, model.counts.select("word", "count"), ["word"], "inner"
    ).groupBy("serial")
    rare = rare.agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
    )
    n_tokens = F.col("n_tokens")
    rare_log_counts = F.zeroifnull("rare_log_counts")
    score = F.col("score") + rare_log_counts
    base_score = (
        F.col("log_counts")
        + rare_log_counts
        - n_tokens * float(np.log10(model.tokens + model.types + 1))
    )
    results = scored.join(rare, "serial", "left").select(
        "row",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / n_tokens).alias("perplexity"),
    )
    return join_findings(documents, results.dropDuplicates(["row"]))


def _hash_word_shapes(
    words: TokenizedTexts, indices: np.ndarray, shapes: int
) -> np.ndarray:
    """Hash the words at `indices` into shapes by their first two bytes and trailing punctuation, if any."""
    starts = words.starts[indices]
    ends = words.ends[indices]
    last = np.frombuffer(words.data, np.uint8)[ends - 1]
    punctuation = np.where(
        (last < ord("0")) | (last > ord("9")) & (last < ord("a")), last, 0
    ).astype(np.uint64)
    prefixes = words.eight_bytes(starts) & LOW_BYTE_MASKS[np.minimum(ends - starts, 2)]
    return (mix64(prefixes << np.uint64(8) | punctuation) % np.uint64(shapes)).view(
        np.int64
    )


def _count_words(shapes: int, batches: Batches) -> Batches:
    """Pre-aggregate a task's word counts in memory-bounded chunks. The end token is the empty word, with shape -1."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = [
            TokenizedTexts(batch["text"], lower=True).strings(),
            pa.repeat(pa.scalar(b"", pa.large_binary()), len(batch)),
        ]
        return pa.RecordBatch.from_struct_array(pa.chunked_array(tokens).value_counts())

    for chunk in chunk_by_weight(
        map(count_batch, split_text_batches(batches, _TEXT_BYTES)),
        len,
        _WORDS_PER_COUNT_CHUNK,
    ):
        merged = pa.concat_batches(chunk)
        encoded = merged["values"].dictionary_encode()
        totals = np.bincount(
            encoded.indices.to_numpy(), merged["counts"].to_numpy()
        ).astype(np.int64)
        words = TokenizedTexts(encoded.dictionary)
        shape_ids = np.full(len(totals), -1)
        shape_ids[words.counts > 0] = _hash_word_shapes(
            words, np.arange(len(words)), shapes
        )
        yield pa.record_batch(
            {
                "word": encoded.dictionary.cast(pa.binary()),
                "shape": shape_ids,
                "count": totals,
            }
        )


def _get_most_common_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent words in a deterministic order, dropping ties that do not all fit.

    N tokens have fewer than sqrt(2N) distinct counts, so the histogram is small enough to collect for any corpus.
    """
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    top_words = counts.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _build_vocabulary(
    counts: DataFrame, config: LanguageModelConfig
) -> tuple[dict, np.ndarray, int]:
    """Return the vocabulary, per-symbol counts, and the number of distinct tokens. Frequent symbols get lower ids."""
    top_words = _get_most_common_words(
        counts.filter("shape >= 0"), config.broadcast_words
    )
    # The end token's shape is -1, which indexes the last column.
    shape_stats = np.zeros((2, config.shapes + 1), np.int64)
    for shape, n_tokens, n_types in (
        counts.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    ):
        shape_stats[:, shape] = n_tokens, n_types
    shortlist = top_words[: config.symbols - config.shapes - 1]
    shortlist_counts = shortlist["count"].to_numpy()
    shortlist_shapes = shortlist["shape"].to_numpy()
    shape_tokens = shape_stats[0, :-1] - np.bincount(
        shortlist_shapes, shortlist_counts, config.shapes
    ).astype(np.int64)
    shape_types = shape_stats[1, :-1] - np.bincount(
        shortlist_shapes, minlength=config.shapes
    )

    frequencies = np.append(shortlist_counts, shape_tokens)
    symbols = (1 + np.argsort(np.argsort(-frequencies, kind="stable"))).astype(np.int32)
    symbol_counts = np.zeros(config.symbols, np.int64)
    symbol_counts[END_SYMBOL], symbol_counts[symbols] = shape_stats[0, -1], frequencies
    vocabulary = {
        "words": top_words["word"].combine_chunks().cast(pa.large_binary()),
        "counts": top_words["count"].to_numpy(),
        "symbols": symbols[: len(shortlist)],
        "shape_symbols": symbols[len(shortlist) :],
        "shape_log_totals": np.log10(shape_tokens + shape_types + 1),
        "ends": int(shape_stats[0, -1]),
    }
    return vocabulary, symbol_counts, int(shape_stats[1].sum())


class _EncodedTexts:
    """Texts encoded as network `symbols`.

    `ranks` holds each word's vocabulary index. `shaped` indexes the words that have no symbol of their own and are
    encoded by their `shapes` instead.
    """

    def __init__(self, texts: pa.Array, vocabulary: dict):
        self.words = words = TokenizedTexts(texts, lower=True)
        self.ranks = (
            pc.index_in(words.strings(), vocabulary["words"])
            .fill_null(len(vocabulary["words"]))
            .to_numpy()
        )
        self.shaped = np.flatnonzero(self.ranks >= len(vocabulary["symbols"]))
        self.shapes = _hash_word_shapes(
            words, self.shaped, len(vocabulary["shape_symbols"])
        )
        symbols = np.append(vocabulary["symbols"], np.int32(END_SYMBOL)).take(
            self.ranks, mode="clip"
        )
        symbols[self.shaped] = vocabulary["shape_symbols"][self.shapes]
        self.symbols = np.insert(symbols, words.first + words.counts, END_SYMBOL)


def _train_and_average(
    texts: DataFrame, weights: Weights, vocabulary: dict, steps: int, rate: float
) -> Weights:
    shortlist = vocabulary["words"].take(np.arange(len(vocabulary["symbols"])))
    shared = texts.sparkSession.sparkContext.broadcast(
        (weights, {**vocabulary, "words": shortlist, "counts": None})
    )
    replicas = texts.mapInArrow(
        partial(_train_replica, shared, steps, rate),
        "place BIGINT, value FLOAT, tokens BIGINT",
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        replicas.groupBy("place")
        .agg(weighted_mean.cast("float").alias("value"))
        .toArrow()
        .sort_by("place")
    )
    shared.unpersist()
    if not len(averaged):
        return weights
    parts = np.split(
        averaged["value"].to_numpy(),
        np.cumsum([param.size for param in weights.values()])[:-1],
    )
    return {
        name: part.reshape(param.shape)
        for (name, param), part in zip(weights.items(), parts)
    }


def _train_replica(
    shared: Broadcast, steps: int, rate: float, batches: Batches
) -> Batches:
    initial_weights, vocabulary = shared.value
    weights = {name: param.copy() for name, param in initial_weights.items()}
    optimiser, n_tokens = Adam(weights.values()), 0
    encoded = (
        _EncodedTexts(batch["text"], vocabulary).symbols
        for batch in split_text_batches(batches)
    )
    for chunk in chunk_by_weight(encoded, len, _TOKENS_PER_TRAINING_CHUNK):
        symbols = np.concatenate(chunk)
        train(weights, optimiser, symbols, _WINDOWS_PER_LANE * steps, steps, rate)
        n_tokens += len(symbols)
    if n_tokens:
        flat = np.concatenate([param.ravel() for param in weights.values()])
        yield pa.record_batch(
            {
                "place": np.arange(len(flat)),
                "value": flat,
                "tokens": np.full(len(flat), n_tokens),
            }
        )


def _compute_count_terms(
    vocabulary: dict, log_counts: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, dict]:
    """Return a batch's encoded symbols and the per-text score terms derived from the broadcast counts."""
    encoded = _EncodedTexts(batch["text"], vocabulary)
    text_idx = encoded.words.text_numbers
    word_log_counts = log_counts[encoded.ranks]
    rare = np.flatnonzero(encoded.ranks == len(vocabulary["words"]))
    log_probs_given_shape = (
        word_log_counts[encoded.shaped] - vocabulary["shape_log_totals"][encoded.shapes]
    )
    return encoded.symbols, {
        "row": batch["row"].take(np.arange(len(batch))),
        "n_tokens": encoded.words.counts + 1,
        "n_known": encoded.words.counts
        - np.bincount(text_idx[rare], minlength=len(batch))
        + (vocabulary["ends"] > 0),
        "log_counts": np.bincount(text_idx, word_log_counts, len(batch))
        + np.log10(vocabulary["ends"] + 1),
        "score": np.bincount(
            text_idx[encoded.shaped], log_probs_given_shape, len(batch)
        ),
        "rare": to_list_array(
            encoded.words.strings(rare).cast(pa.binary()), text_idx[rare], len(batch)
        ),
    }


def _score_texts(shared: Broadcast, batches: Batches) -> Batches:
    """Score texts, treating `rare` words (those not in the broadcast counts) as unseen. A later join corrects this."""
    weights, vocabulary = shared.value
    log_counts = np.log10(np.append(vocabulary["counts"], 0) + 1)
    prepared = (
        _compute_count_terms(vocabulary, log_counts, batch)
        for batch in split_text_batches(batches, _TEXT_BYTES)
    )
    for chunk in chunk_by_weight(
        prepared, lambda item: len(item[0]), _TOKENS_PER_SCORING_CHUNK
    ):
        network_scores = log_likelihoods(
            weights, np.concatenate([symbols for symbols, _ in chunk])
        ) / np.log(10)
        for _, terms in chunk:
            batch_scores, network_scores = np.split(network_scores, [len(terms["row"])])
            yield pa.record_batch({**terms, "score": terms["score"] + batch_scores})
