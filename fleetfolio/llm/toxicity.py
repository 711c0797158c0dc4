"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and word prefixes. Noisy-OR pooling combines these into a
document score, so training needs only document labels. The sentence scores then locate the toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.llm.adam import Adam
from fleetfolio.llm.batches import Batches, to_list_array, split_text_batches
from fleetfolio.llm.corpus import make_text_udf, sanitise_text, with_fields
from fleetfolio.llm.words import (
    ALPHANUMERIC_TABLE,
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    HashSet,
    TokenizedTexts,
)
from fleetfolio.sources.scratch import release_staged, stage_with_metrics

_SENTENCE_ENDS = bytes(byte in b".!?\n" for byte in range(256))
_PREFIX_BYTES = range(4, 9)
# Minimum G statistic for a feature to count as over-represented in toxic documents (p is roughly 0.001).
_MIN_G_STATISTIC = 10.0
_TYPICAL_WORDS = 256
_TRAINING_STEPS = 600

_SCORES_SCHEMA = (
    "score DOUBLE, sentences ARRAY<STRUCT<start: BIGINT, end: BIGINT, score: DOUBLE>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: log-odds are `bias`, plus the `weights` of the features present, plus a length term.

    `features` holds the sorted feature hashes. `length_weight` compensates for longer documents having more
    chances of a false positive sentence.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    length_weight: float

    @cached_property
    def lookup(self) -> HashSet:
        return HashSet(self.features)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    max_features: int = 2048,
    max_occurrences: int = 2_000_000,
    l1_penalty: float = 1.0,
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, `toxic`: 1 or 0). The text is the model's only input.

    The training set is bounded: at most `max_documents` labelled ids are sampled by hash, and their texts are
    downsampled to about `max_occurrences` feature occurrences. Feature selection runs in Spark and keeps the top
    `max_features` by G statistic. `l1_penalty` is the L1 regularisation strength for a feature at the selection
    threshold, which lets truly predictive features explain away spurious ones. It decays steeply as the G statistic
    grows, so that an insult keeps its weight even if it rarely occurs on its own.

    Null ids and labels are ignored, an id or text with conflicting labels is toxic, and texts are deduplicated.
    With no toxic examples, or no examples at all, the model scores everything near zero.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled = documents.select("doc_id", sanitise_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples, totals = stage_with_metrics(
        labelled.groupBy("text").agg(F.max("toxic").alias("toxic")),
        all=F.count("*"),
        toxic=F.count_if("toxic"),
    )
    features, g_statistics = _select_features(
        examples, totals["toxic"], totals["all"], max_features
    )

    feature_bags_udf = make_text_udf(
        partial(_build_feature_bags, HashSet(features)),
        "words BIGINT, sentences BIGINT, sentence ARRAY<INT>, feature ARRAY<INT>",
    )
    bags = examples.select(
        "toxic",
        F.xxhash64("text").alias("draw"),
        F.inline(F.array(feature_bags_udf("text"))),
    )
    bags, bag_metrics = stage_with_metrics(
        bags.filter("words > 0"), occurrences=F.sum(F.size("feature"))
    )
    sample_fraction = max_occurrences / (bag_metrics["occurrences"] or 1)
    is_sampled = (F.pmod("draw", F.lit(1 << 20)) < sample_fraction * (1 << 20)) & (
        F.size("feature") <= max_occurrences
    )
    sample = bags.filter(is_sampled).toArrow().sort_by("draw")
    release_staged(examples, bags)
    return _fit(sample, features, l1_penalty * (_MIN_G_STATISTIC / g_statistics) ** 4)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxicity probability as `score`, along with its flagged `sentences`.

    Each sentence has `start` and exclusive `end` code point offsets, and its own `score`. A sentence is flagged if
    its text scores at least 0.5 and its own score is at least half the highest sentence score in that text.

    Texts with no words, including null and empty ones, score 0. Long texts are never truncated. Rows are scored
    independently, regardless of id, and empty input produces an empty result.
    """
    return with_fields(
        documents,
        make_text_udf(partial(_score_texts, model), _SCORES_SCHEMA)(sanitise_text()),
    )


def _tokenise(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes) for whole words, then for each prefix length."""
    yield np.arange(len(words)), words.hashes()
    lengths = words.ends - words.starts
    prefixes = words.eight_bytes(words.starts)
    for prefix_length in _PREFIX_BYTES:
        word_idx = np.flatnonzero(lengths >= prefix_length)
        yield word_idx, (
            prefixes[word_idx] & LOW_BYTE_MASKS[prefix_length]
        ) * HASH_MULTIPLIER


class _Sentences:
    """A batch of texts split into sentences, with the batch-wide `sentence` index and `feature` index of each match."""

    def __init__(self, texts: pa.Array, known: HashSet):
        self.words = words = _tokenise(texts)
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.data.translate(_SENTENCE_ENDS), np.bool_)
        )
        is_sentence_start = np.zeros(len(words) + 1, np.bool_)
        is_sentence_start[np.searchsorted(words.starts, delimiter_offsets)] = (
            is_sentence_start[words.first]
        ) = True
        self.first_words = np.flatnonzero(is_sentence_start[:-1])
        self.texts = words.text_numbers[self.first_words]
        matches = [
            (indices, *known.find(hashes))
            for indices, hashes in _extract_features(words)
        ]
        word_idx = np.concatenate(
            [indices[positions] for indices, positions, _ in matches]
        )
        order = np.argsort(word_idx, kind="stable")
        self.sentence = np.searchsorted(self.first_words, word_idx[order], "right") - 1
        self.feature = np.concatenate([feature_idx for _, _, feature_idx in matches])[
            order
        ]


def _count_features(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, 4 << 20):
        words = _tokenise(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for word_idx, hashes in _extract_features(words):
            encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
            pairs = words.text_numbers[word_idx] << 32 | encoded.indices.to_numpy()
            text_idx, feature_idx = np.divmod(pc.unique(pairs).to_numpy(), 1 << 32)
            count = partial(np.bincount, minlength=len(encoded.dictionary))
            yield pa.record_batch(
                {
                    "feature": encoded.dictionary,
                    "having": count(feature_idx),
                    "toxic": count(feature_idx[is_toxic[text_idx]]),
                }
            )


def _select_features(
    examples: DataFrame, num_toxic: int, num_examples: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features most associated with toxicity, and their G statistics."""

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0.0)
            for count in (successes, trials - successes)
        )

    counts = examples.mapInArrow(
        _count_features, "feature BIGINT, having BIGINT, toxic BIGINT"
    ).groupBy("feature")
    counts = counts.agg(F.sum("having").alias("having"), F.sum("toxic").alias("toxic"))
    toxic_doc_freq = F.col("toxic")
    doc_freq = F.col("having")
    split_log_likelihood = log_likelihood(toxic_doc_freq, doc_freq) + log_likelihood(
        num_toxic - toxic_doc_freq, num_examples - doc_freq
    )
    g_statistic = 2 * (
        split_log_likelihood
        - log_likelihood(F.lit(num_toxic), F.lit(max(num_examples, 1)))
    )
    significant = counts.filter(
        (toxic_doc_freq * num_examples > doc_freq * num_toxic)
        & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_features = significant.select("feature", g_statistic.alias("evidence")).orderBy(
        F.desc("evidence"), "feature"
    )
    top_features = top_features.limit(max_features).toArrow()
    features = top_features["feature"].to_numpy().view(np.uint64)
    return np.sort(features), top_features["evidence"].to_numpy()[np.argsort(features)]


def _build_feature_bags(known: HashSet, texts: pa.Array) -> dict:
    sentences = _Sentences(texts, known)
    sentence_counts = np.bincount(sentences.texts, minlength=len(texts))
    text_idx = sentences.texts[sentences.sentence]
    local_sentence_idx = (
        sentences.sentence - (np.cumsum(sentence_counts) - sentence_counts)[text_idx]
    )
    return {
        "words": sentences.words.counts,
        "sentences": sentence_counts,
        "sentence": to_list_array(
            pa.array(local_sentence_idx, pa.int32()), text_idx, len(texts)
        ),
        "feature": to_list_array(
            pa.array(sentences.feature, pa.int32()), text_idx, len(texts)
        ),
    }


def _log_length(word_counts: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(word_counts, _TYPICAL_WORDS) / _TYPICAL_WORDS)


def _fit(
    bags: pa.Table, features: np.ndarray, l1_penalties: np.ndarray
) -> ToxicityModel:
    """Maximise the L1-penalised noisy-OR likelihood of the labels, with non-negative feature weights."""
    is_toxic = bags["toxic"].to_numpy()
    sentence_counts = bags["sentences"].to_numpy()
    sentence_lists = bags["sentence"].combine_chunks()
    feature_idx = bags["feature"].combine_chunks().flatten().to_numpy().astype(np.int64)
    sentence_keys = (
        sentence_lists.value_parent_indices().to_numpy() << 32
        | sentence_lists.flatten().to_numpy()
    )
    instance_keys, instance_idx = np.unique(sentence_keys, return_inverse=True)
    # A bag's sentences without features all score the same, so collapse them into one instance weighted by their count.
    bag_idx = np.append(instance_keys >> 32, np.arange(len(bags)))
    instance_counts = np.append(
        np.ones(len(instance_keys)),
        sentence_counts - np.bincount(instance_keys >> 32, minlength=len(bags)),
    )
    log_lengths = _log_length(bags["words"].to_numpy())[bag_idx]

    weights = np.zeros(len(features))
    prior_params = np.array([-6.0, -1.0])
    optimiser = Adam([weights, prior_params])
    for step in range(_TRAINING_STEPS):
        logits = (
            prior_params[0]
            + prior_params[1] * log_lengths
            + np.bincount(instance_idx, weights[feature_idx], len(bag_idx))
        )
        hazards = np.logaddexp(0, logits)
        bag_hazards = np.bincount(bag_idx, instance_counts * hazards, len(bags))
        grad_bag_hazards = np.where(
            is_toxic, -1 / np.expm1(np.clip(bag_hazards, 1e-12, 50)), 1.0
        )
        grad_logits = grad_bag_hazards[bag_idx] * instance_counts * -np.expm1(-hazards)
        grad_weights = (
            np.bincount(feature_idx, grad_logits[instance_idx], len(features))
            + l1_penalties
        )
        optimiser.step(
            [
                grad_weights,
                np.array([grad_logits.sum(), (grad_logits * log_lengths).sum()]),
            ],
            0.2 * (1 - step / _TRAINING_STEPS),
        )
        np.maximum(weights, 0, out=weights)
        prior_params[1] = np.clip(prior_params[1], -1, 0)
    return ToxicityModel(
        features[weights > 0], weights[weights > 0], *prior_params.tolist()
    )


def _score_texts(model: ToxicityModel, texts: pa.Array) -> dict:
    sentences = _Sentences(texts, model.lookup)
    feature_logits = np.bincount(
        sentences.sentence, model.weights[sentences.feature], len(sentences.texts)
    )
    prior_logits = model.bias + model.length_weight * _log_length(
        sentences.words.counts
    )
    hazards = np.logaddexp(0, prior_logits[sentences.texts] + feature_logits)
    scores = 0 - np.expm1(-np.bincount(sentences.texts, hazards, len(texts)))
    sentence_scores = -np.expm1(-hazards)

    max_sentence_scores = np.zeros(len(texts))
    np.maximum.at(max_sentence_scores, sentences.texts, sentence_scores)
    is_flagged = (scores[sentences.texts] >= 0.5) & (
        sentence_scores >= max_sentence_scores[sentences.texts] / 2
    )
    last_words = np.append(sentences.first_words, len(sentences.words))[1:] - 1
    spans = sentences.words.spans(
        sentences.first_words[is_flagged], last_words[is_flagged]
    )
    flagged_sentences = pa.record_batch(
        {**spans, "score": sentence_scores[is_flagged]}
    ).to_struct_array()
    return {
        "score": scores,
        "sentences": to_list_array(
            flagged_sentences, sentences.texts[is_flagged], len(texts)
        ),
    }
