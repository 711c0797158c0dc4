import re
from collections import Counter
from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetfolio.llm import plans
from fleetfolio.llm.quality import (
    FalseRejectionBound,
    QualityRule,
    apply_quality_rules,
    binomial_tail,
    calibrate,
    compute_quality_metrics,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    collect_and_check_passthrough,
    create_documents_df,
    generate_text,
    read_table_rows,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_computes_edge_case_metrics_and_applies_no_cutoffs_without_labels(spark):
    half_repeated_text = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a"),
        (2, "a a a a"),
        (3, "x <y>\n\n\nx <y>\nx <y>\r\n \n "),
        (4, half_repeated_text),
        (5, "#a " * 49),
    ]
    documents_df = create_documents_df(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "kept": F.lit("replaced")}
    )
    result = collect_and_check_passthrough(
        apply_quality_rules(documents_df, spark.createDataFrame([], LABELS_SCHEMA))
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        assert tuple(row[name] for name in BASE_COLUMNS) == compute_base_metrics(
            row["text"]
        )
        assert (row["kept"], row["strictness"]) == (not row["base_failed"], 0)


def test_calibrates_cutoffs_per_stratum_and_pools_small_strata(spark):
    def build_text(doc_id, num_symbols):
        return generate_text(doc_id, 80) + " " + "#" * num_symbols

    # IDs 0-199 are prose and 200-399 are code, where symbols are common. The rest each have a unique language.
    rows = [
        (doc_id, build_text(doc_id, 40 * (200 <= doc_id < 400 or doc_id % 5 == 0)))
        for doc_id in range(600)
    ]
    labels = [
        (doc_id, int(200 <= doc_id < 400 or doc_id % 5 > 0)) for doc_id in range(590)
    ] + [(1, 0), (None, 1), (595, None)]
    id_col = F.col("doc_id")
    lang_col = (
        F.when(id_col < 200, None)
        .when(id_col < 400, "code")
        .otherwise(id_col.cast("string"))
    )
    documents_df = create_documents_df(spark, rows).withColumn("lang", lang_col)
    result = collect_and_check_passthrough(
        apply_quality_rules(documents_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    rejected = {row["doc_id"]: row["failed_rules"] for row in result if not row["kept"]}
    assert rejected == {
        doc_id: ["symbols"] for doc_id in range(0, 600, 5) if not 200 <= doc_id < 400
    }


def test_binomial_tail_is_exact(spark):
    cases = [(0, 0), (0, 59), (3, 100), (100, 100), (900, 20_000)]
    tails_df = spark.createDataFrame(cases, "k BIGINT, n BIGINT").select(
        binomial_tail(F.col("k"), F.col("n"), 0.05)
    )
    for (k, n), (tail,) in zip(cases, tails_df.collect()):
        expected = Fraction(
            sum(comb(n, count) * 19 ** (n - count) for count in range(k + 1)), 20**n
        )
        assert tail == pytest.approx(float(expected), rel=1e-9)


def test_false_rejection_bound_holds_in_all_strata_with_mostly_bad_documents(spark):
    # Good documents have uniformly distributed values, so the true false rejection rate is 1 - cutoff.
    # Bad documents outnumber them two to one, which favors stricter cutoffs.
    rng = np.random.default_rng(0)
    num_strata = 60
    stratum_size = 1200
    holdout = {
        "stratum": np.repeat(np.arange(num_strata), stratum_size),
        "part": rng.random(num_strata * stratum_size),
        "whole": np.ones(num_strata * stratum_size),
        "good": np.arange(num_strata * stratum_size) % 3 == 0,
    }
    rules = [QualityRule("share", "part", "whole", 1.0, 0.75)]
    calibrations = calibrate(
        spark.createDataFrame(pa.table(holdout)), FalseRejectionBound(0.1, 0.95), rules
    ).collect()
    true_rates = [1 - row.cutoffs.share for row in calibrations]
    assert (
        len(calibrations) == num_strata
        and max(true_rates) <= 0.1
        and np.mean(true_rates) > 0.04
    )
    assert max(row.p_value for row in calibrations) <= 0.05 / num_strata


def test_metrics_use_no_python_udfs_and_sort_each_text_once(spark, tiny_dir):
    texts_df = spark.read.parquet(f"{tiny_dir}/documents.parquet").select("text")
    plan = (
        compute_quality_metrics(texts_df)
        .where("base_failed")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas", plan) and plan.count("sort_array") == 1


def test_plan_computes_exact_metrics_and_agrees_with_labels(spark, sample_dir):
    result = {
        row.doc_id: row for row in plans.quality_verdicts(spark, sample_dir).collect()
    }
    for row in read_table_rows(sample_dir, "documents"):
        assert tuple(
            result[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == compute_base_metrics(row["text"])
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if not result[row["doc_id"]].base_failed
    ]
    confusion = Counter((row["quality"], result[row["doc_id"]].kept) for row in labels)
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
