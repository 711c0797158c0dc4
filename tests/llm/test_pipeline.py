from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
)

QUESTION = generate_text("question", 20)
SHARED = generate_text("shared", 60)
ORIGINAL = generate_text("original", 400)
TEXTS = {
    1: f"{SHARED}\n{generate_text(1, 80)}",
    2: f"{generate_text(2, 80)}\n{SHARED}",
    3: ORIGINAL,
    4: ORIGINAL,
    5: f"{ORIGINAL} postscript",
    6: f"{generate_text(6, 80)} {QUESTION}",
    7: "too short",
    8: "spam " * 100,
    9: None,
    10: generate_text(10, 5000),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "lang": "xx",
                "source": "test",
                "n_chars": text and len(text),
            }
            for doc_id, text in TEXTS.items()
        ],
        "labels": [{"doc_id": 1, "quality": None}, {"doc_id": 3, "quality": 1}],
        "benchmark": [{"item_id": 1, "text": QUESTION}],
    }
    schemas = {"labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})}
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schemas.get(name)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_output_feeds_next_stage(spark, folder, tmp_path):
    documents_df, doc_ids_by_stage = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, documents_df, folder).write.parquet(str(tmp_path / name))
        previous_df, documents_df = documents_df, spark.read.parquet(
            str(tmp_path / name)
        )
        assert documents_df.schema == previous_df.schema
        doc_ids_by_stage.append(sorted(row.doc_id for row in documents_df.collect()))
    assert doc_ids_by_stage == [
        [1, 2, 3, 4, 5, 6, 10],
        [1, 2, 3, 5, 6, 10],
        [1, 2, 3, 6, 10],
        [1, 2, 3, 10],
    ]
    expected = {**TEXTS, 2: generate_text(2, 80)}
    assert all(
        (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        for row in documents_df.collect()
    )


def test_run_packs_retained_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} == {1, 2, 3, 10}
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in pieces if piece.start == 0
    )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, None, 905, 905, 906, 906, -908]),
        ("line_dedup", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("near_duplicates", [None, None, None, 903, 904, 905, 905, 906, 907, -908]),
        ("decontamination", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("packing", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_tables(spark, folder, name, ids):
    stage = dict(corpus_pipeline.STAGES)[name]
    null_col = F.lit(None)
    extra_columns = {
        "lang": null_col.cast("string"),
        "n_chars": null_col.cast("long"),
        "kept": F.lit(7),
        "n_words": F.lit(7),
    }
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumns(extra_columns)
    result_df = stage(spark, documents_df, folder)
    if name == "packing":
        assert Counter(
            piece.doc_id for piece in result_df.filter("start = 0").collect()
        ) == Counter(ids)
    else:
        rows = collect_and_check_passthrough(result_df)
        assert result_df.dtypes == documents_df.dtypes and Counter(
            row["doc_id"] for row in rows
        ) == Counter(ids)
        assert all(
            (row["doc_id"], row["text"]) in EDGE_CASE_ROWS
            and row["kept"] == row["n_words"] == 7
            for row in rows
        )
    assert stage(spark, documents_df.limit(0), folder).collect() == []
