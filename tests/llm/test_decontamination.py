import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fleetfolio.llm import decontamination, plans
from fleetfolio.llm.decontamination import decontaminate, find_contamination
from fleetfolio.llm.statements import BENCHMARK_CONTAMINATION_SQL
from fleetfolio.llm.words import (
    ALPHANUMERIC_TABLE,
    HashSet,
    TokenizedTexts,
    hash_ngrams,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_and_check_passthrough,
    create_documents_df,
    lower_ascii,
    generate_text,
)

QUESTION = generate_text("question", 14)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Short Élan!"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"Über alles: {QUESTION.replace(' ', ', ').replace('k', 'K')}. The end"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:])),
    (4, "a short_Élan, a short élan, a shorter Élan and a nameless one"),
    (5, "short"),
    (6, "Élan"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def expected_contamination(text):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = tokenize(item)
        for ngram in (
            item[start : start + 10] for start in range(max(len(item) - 9, 1)) if item
        ):
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
    return (
        [
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        ],
        len(matched_positions),
        sorted(item_ids - {None}),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 400])
def test_matches_brute_force_with_single_or_multiple_shards(
    spark, benchmark, broadcast_bytes
):
    result = collect_and_check_passthrough(
        find_contamination(
            create_documents_df(spark, ROWS, 1),
            benchmark,
            broadcast_bytes=broadcast_bytes,
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(ROWS)
    for row in result:
        assert (
            tokenize(row["clean_text"]),
            row["n_hit"],
            row["item_ids"],
        ) == expected_contamination(row["text"])
        assert row["n_words"] == len(tokenize(row["text"]))
    assert {row["doc_id"] for row in result if row["contaminated"]} == {1, 4}


def test_hash_collision_is_not_a_match():
    tokens = TokenizedTexts(pa.array(["left right"]), ALPHANUMERIC_TABLE)
    index = pa.record_batch({"ngram": [b"other words", b"left right"]})
    colliding_hashes = HashSet(np.repeat(hash_ngrams(tokens.hashes(), 2), 2))
    assert decontamination._find_ngram_matches(
        tokens, index, colliding_hashes, np.array([2])
    ).tolist() == [[0], [1]]


def test_removes_documents_or_spans(spark, benchmark):
    documents_df = create_documents_df(spark, ROWS)
    filtered_df, redacted_df = (
        decontaminate(documents_df, benchmark, mode) for mode in ("documents", "spans")
    )
    assert filtered_df.columns == redacted_df.columns == documents_df.columns
    assert Counter(
        row["doc_id"] for row in collect_and_check_passthrough(filtered_df)
    ) == Counter(doc_id for doc_id, _ in ROWS if doc_id not in (1, 4))
    assert {
        row["doc_id"]: row["text"] for row in collect_and_check_passthrough(redacted_df)
    }[1] == "Über alles: . The end"


def test_empty_tables(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    assert decontaminate(
        create_documents_df(spark, ROWS), benchmark.limit(0)
    ).count() == len(ROWS)


def test_plan_matches_sql(spark, sample_dir):
    assert_matches_sql(
        plans.benchmark_contamination(spark, sample_dir),
        sample_dir,
        BENCHMARK_CONTAMINATION_SQL,
    )
