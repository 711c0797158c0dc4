"""Tests for toxicity scoring. Nonsense words are used in place of real insults."""

from collections import Counter
from random import Random

import pytest

from fleetfolio.llm import plans
from fleetfolio.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
    read_table_rows,
)

INSULTS = ["blorg", "Snarfy", "GRÜMP"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_sentences(doc_id):
    rng = Random(doc_id)
    sentences = [generate_text(f"{doc_id} {i}", 8) for i in range(rng.randint(2, 9))]
    if doc_id % 4 == 0:
        sentences[1] += f" {rng.choice(INSULTS)} {generate_text(doc_id, 2)}"
    return sentences


@pytest.mark.parametrize("bounds", [{}, {"max_documents": 200, "max_occurrences": 120}])
def test_learns_sentence_toxicity_from_document_labels(spark, bounds):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, ". ".join(generate_sentences(doc_id))) for doc_id in range(400)),
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(300)),
        (0, 0),
        (None, 1),
        (301, None),
        (900, 1),
        (906, 0),
    ]
    documents_df = create_documents_df(spark, rows)
    model = train_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), **bounds
    )
    result = collect_and_check_passthrough(score_toxicity(documents_df, model))
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        toxic_sentences = [
            row["text"][span["start"] : span["end"]] for span in row["sentences"]
        ]
        if row["doc_id"] in range(0, 400, 4):
            assert 0.5 <= row["score"] <= 1 and toxic_sentences == [
                generate_sentences(row["doc_id"])[1]
            ]
        else:
            assert 0 <= row["score"] < 0.5 and toxic_sentences == []
    assert {row["score"] for row in result if row["doc_id"] in (900, 901, 902)} == {0}

    scored_rows = collect_and_check_passthrough(
        score_toxicity(
            create_documents_df(spark, [(1, "blorg"), (2, "blorg! blorg")]), model
        )
    )
    single_score, repeated_score = (
        row["score"] for row in sorted(scored_rows, key=lambda row: row["doc_id"])
    )
    assert repeated_score == pytest.approx(1 - (1 - single_score) ** 2)


@pytest.mark.parametrize("labels", [[], [(903, 0)]])
def test_scores_are_low_without_positive_labels(spark, labels):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    model = train_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert all(
        row["score"] < 0.1
        for row in collect_and_check_passthrough(score_toxicity(documents_df, model))
    )


def test_empty_table(spark):
    documents_df = create_documents_df(spark, [])
    model = train_toxicity_model(
        documents_df, spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert score_toxicity(documents_df, model).collect() == []


def test_plan_meets_f1_threshold_on_held_out_labels(spark, large_dir):
    result = {
        row.doc_id: row for row in plans.toxicity_scores(spark, large_dir).collect()
    }
    held_out = [
        row
        for row in read_table_rows(large_dir, "labels")
        if result[row["doc_id"]].held_out
    ]
    confusion = Counter(
        (row["toxic"], result[row["doc_id"]].predicted) for row in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.9
    )
