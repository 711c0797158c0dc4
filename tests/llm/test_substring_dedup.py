from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from fleetfolio.llm import plans
from fleetfolio.llm.statements import REPEATED_PASSAGES_SQL
from fleetfolio.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
    split_words,
)


def reference_substring_dedup(texts, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(split_words(text)))
    deduplicated = {}
    for text in texts:
        duplicate_starts = (
            start
            for start, ngram in enumerate(get_ngrams(split_words(text)))
            if counts[ngram] > 1
        )
        duplicate_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated[text] = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in duplicate_positions
        ]
    return deduplicated


def build_corpus():
    rng = Random(1)
    shared_passage = generate_text("hot", 60)
    repeated_passage = generate_text("twice", 35)
    return [
        *EDGE_CASE_ROWS,
        *(
            (i, f"{generate_text(i, i)} {shared_passage}\n{generate_text(-i, 40 - i)}")
            for i in range(40)
        ),
        *((100 + i, " ".join(rng.choices("ab", k=120))) for i in range(20)),
        (200, f"{repeated_passage} between {repeated_passage.replace(' ', chr(9))}"),
        (201, f"a {generate_text('one short', 34)} b"),
        (202, f"c {generate_text('one short', 34)} d"),
        (203, generate_text("case", 50)),
        (204, generate_text("case", 50).upper()),
        (205, "echo " * 35),
        (206, "drum " * 36),
        (207, "tick tock " * 300),
    ]


@pytest.mark.parametrize(
    ("window", "minimiser_words", "crowd"), [(35, 8, 1000), (12, 2, 3), (1, 8, 2)]
)
def test_matches_brute_force_reference(spark, window, minimiser_words, crowd):
    rows = build_corpus()
    expected = reference_substring_dedup([text for _, text in rows], window)
    documents_df = create_documents_df(spark, rows).withColumns(
        {"input": F.col("text"), "N_WORDS": F.lit("replaced")}
    )
    result = collect_and_check_passthrough(
        remove_repeated_passages(documents_df, window, minimiser_words, crowd)
    )
    assert Counter((row["doc_id"], row["input"]) for row in result) == Counter(rows)
    for row in result:
        words = split_words(row["input"])
        expected_words = expected[row["input"]]
        assert (split_words(row["text"]), row["n_words"], row["n_removed"]) == (
            expected_words,
            len(words),
            len(words) - len(expected_words),
        )
        removed_passages = [
            row["input"][span["start"] : span["end"]] for span in row["removed_spans"]
        ]
        assert len(split_words(" ".join(removed_passages))) == row["n_removed"]
        assert row["n_removed"] or row["text"] == row["input"]


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_plan_matches_sql(spark, tiny_dir):
    assert_matches_sql(
        plans.repeated_passages(spark, tiny_dir), tiny_dir, REPEATED_PASSAGES_SQL
    )
