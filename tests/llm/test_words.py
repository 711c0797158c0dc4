import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfolio.llm.batches import (
    chunk_by_weight,
    slice_by_bytes,
    align_batches_to_groups,
)
from fleetfolio.llm.words import HashSet, TokenizedTexts, hash_ngrams, rank_ngrams
from tests.llm.texts import split_words

TEXTS = st.lists(
    st.text("ab é\N{GRINNING FACE}\n\t\x00\N{NO-BREAK SPACE}", max_size=40), max_size=5
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenization_returns_expected_words_spans_and_hashes(texts):
    words = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [word.decode() for word in words.strings().to_pylist()] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    word_indices = np.arange(len(words))
    spans = zip(words.text_numbers, *words.spans(word_indices, word_indices).values())
    assert [texts[text_idx][start:end] for text_idx, start, end in spans] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(st.lists(st.integers(0, 2), min_size=3, max_size=40))
@settings(deadline=None)
def test_ranks_and_hashes_uniquely_identify_ngrams(word_ids):
    ngrams = [tuple(word_ids[start : start + 3]) for start in range(len(word_ids) - 2)]
    ranks = rank_ngrams(np.array(word_ids, np.int32), np.arange(len(ngrams)), 3)
    for ngram_ids in (ranks, hash_ngrams(np.array(word_ids, np.uint64), 3)):
        assert (
            len(set(zip(ngrams, ngram_ids))) == len(set(ngrams)) == len(set(ngram_ids))
        )


def test_hash_set_finds_all_matching_entries():
    query_indices, entry_indices = HashSet(
        np.array([3, 7, 7, 2**63], np.uint64)
    ).find(np.array([7, 5, 2**63], np.uint64))
    assert list(zip(query_indices, entry_indices)) == [(0, 1), (0, 2), (2, 3)]


def test_batching_preserves_rows_and_does_not_split_groups():
    texts = pa.array(["a" * size for size in (3, 0, 25, 4, 4, 4)])
    assert [
        text for row_slice in slice_by_bytes(texts, 10) for text in texts[row_slice]
    ] == list(texts)
    assert list(chunk_by_weight([3, 4, 9, 1], int, 7)) == [[3, 4], [9], [1]]
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3], [4, 5])
    )
    assert [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, "key")
    ] == [[1, 1, 1], [2, 2], [3, 4], [5]]
