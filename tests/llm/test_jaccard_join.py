from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetfolio.llm import plans
from fleetfolio.llm.jaccard_join import (
    ShingleSets,
    SimilarityConfig,
    drop_near_duplicates,
    prune_candidates,
    cluster_near_duplicates,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    lower_ascii,
    generate_text,
    read_table_rows,
    split_words,
)

COLUMNS = ("doc_id", "class_id", "class_size", "n_links", "n_copies")


def brute_force_classes(rows, threshold=0.8, shingle_size=5):
    doc_tokens = [tuple(split_words(lower_ascii(text))) for _, text in rows]
    shingle_sets = [
        {
            tokens[start : start + shingle_size]
            for start in range(max(len(tokens) - shingle_size + 1, 1))
        }
        for tokens in doc_tokens
    ]
    inverted_index = defaultdict(set)
    for index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].add(index)
    candidate_sets = [
        set().union(*(inverted_index[shingle] for shingle in shingles))
        for shingles in shingle_sets
    ]
    neighbors = [
        {
            other
            for other in candidates
            if len(shingles & shingle_sets[other]) / len(shingles | shingle_sets[other])
            >= threshold
        }
        for shingles, candidates in zip(shingle_sets, candidate_sets)
    ]
    expected = Counter()
    duplicate_counts = Counter(doc_tokens)
    for index, (doc_id, _) in enumerate(rows):
        members = {index}
        while (
            reachable := set().union(*(neighbors[member] for member in members))
        ) != members:
            members = reachable
        member_ids = [rows[member][0] for member in members]
        class_id = None if None in member_ids else min(member_ids)
        expected[
            doc_id,
            class_id,
            len(members),
            len(neighbors[index]) - 1,
            duplicate_counts[doc_tokens[index]],
        ] += 1
    return expected


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def build_corpus():
    base_text = generate_text("base", 150)
    chain_words = generate_text("chain", 400).split()
    numbers = list(map(str, range(14)))
    return [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, apply_random_edits(base_text, doc_id, doc_id % 5))
            for doc_id in range(60)
        ),
        *(
            (100 + step, " ".join(chain_words[8 * step : 8 * step + 100]))
            for step in range(25)
        ),
        (200, " ".join(numbers)),
        (201, " ".join(numbers[:12])),
        (202, " ".join(numbers[3:])),
        (203, "ONE\n"),
        (204, "one two"),
    ]


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [(SimilarityConfig(), 1024), (SimilarityConfig(0.7, 3), 7)],
)
def test_clustering_matches_brute_force(spark, similarity, block_size):
    result = collect_and_check_passthrough(
        cluster_near_duplicates(
            create_documents_df(spark, build_corpus()), similarity, block_size
        )
    )
    expected = brute_force_classes(
        build_corpus(), similarity.threshold, similarity.shingle_words
    )
    assert Counter(tuple(row[name] for name in COLUMNS) for row in result) == expected


def test_posterior_matches_beta_distribution_upper_tail():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (5, 20, 26, 32):
        density = grid**matches * (1 - grid) ** (32 - matches)
        tail = density[grid >= 0.8].sum() / density.sum()
        assert SimilarityConfig().posteriors(32)[matches] == pytest.approx(
            tail, rel=1e-4
        )


def test_pruning_drops_dissimilar_candidates_and_keeps_those_at_threshold():
    similarity = SimilarityConfig()
    rng = np.random.default_rng(0)
    match_probabilities = np.repeat([1.0, 0.8, 0.3], [1, 5000, 5000])[:, None]
    signatures = (
        rng.random((len(match_probabilities), 4 * similarity.bands))
        >= match_probabilities
    ).astype(np.uint16)
    assert prune_candidates(
        similarity, signatures, 0, np.arange(1, len(signatures))
    ).tolist() == list(range(1, 5001))


@given(st.lists(st.text("abc", max_size=12), min_size=1, max_size=7), st.integers(1, 3))
@settings(deadline=None)
def test_jaccard_similarity_is_exact(texts, shingle_size):
    reference_sets = [
        {
            text[start : start + shingle_size]
            for start in range(max(len(text) - shingle_size + 1, 1))
        }
        for text in texts
    ]
    shingle_sets = ShingleSets(pa.array(map(" ".join, texts)), shingle_size)
    for index, shingles in enumerate(reference_sets):
        expected = [
            len(shingles & other) / len(shingles | other) for other in reference_sets
        ]
        assert (
            shingle_sets.jaccard(index, np.arange(len(reference_sets))).tolist()
            == expected
        )


def test_near_duplicates_are_compared_by_differing_shingles_only():
    base_text = generate_text("base", 5000)
    shingle_sets = ShingleSets(
        pa.array(apply_random_edits(base_text, seed, 2) for seed in range(20)), 5
    )
    # Each edited word removes five shingles and adds five new ones.
    assert max(map(len, shingle_sets.deviations)) <= 2 * 10


def test_keeps_one_document_per_cluster(spark):
    text = generate_text("kept", 300)
    documents_df = create_documents_df(
        spark,
        [
            (3, text),
            (2, apply_random_edits(text, 0, 1)),
            (1, text),
            (1, text),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(
        row["doc_id"] for row in collect_and_check_passthrough(deduplicated_df)
    ) == [1, 4]


def test_empty_table(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_plan_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    result = plans.near_duplicate_classes(spark, sample_dir).select(*COLUMNS).collect()
    assert Counter(map(tuple, result)) == brute_force_classes(rows)
