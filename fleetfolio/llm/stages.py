"""Pipeline stages that turn raw documents into training sequences. Each consumes the previous stage's output.

See each stage's operator for edge-case handling. All stages except packing return their input columns unchanged,
apart from `text` and `n_chars` when lines are removed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.llm.corpus import read_table, read_texts
from fleetfolio.llm.decontamination import decontaminate
from fleetfolio.llm.jaccard_join import drop_near_duplicates
from fleetfolio.llm.line_dedup import remove_common_blocks
from fleetfolio.llm.plans import pack_for_training
from fleetfolio.llm.quality import apply_quality_rules
from fleetfolio.session import configure
from fleetfolio.sources.inputs import repartition_for_compute
from fleetfolio.sources.scratch import release_staged, stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _set_aside(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the row, with blank text, in `document` so outputs can't overwrite it."""
    return documents.select(
        "doc_id",
        "text",
        *extra_cols,
        F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _restore_document_columns(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def keep_good_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    evaluated = apply_quality_rules(
        _set_aside(documents, "lang"), read_table(spark, data_dir, "labels")
    )
    return _restore_document_columns(evaluated.filter("kept"))


def delete_copied_lines(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove blocks of lines duplicated from earlier documents, and drop documents that lose all their lines."""
    configure(spark)
    deduplicated = remove_common_blocks(_set_aside(documents))
    has_removed_lines = F.col("n_removed_lines") > 0
    n_chars = F.when(has_removed_lines, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    filtered = deduplicated.filter(
        ~has_removed_lines | (F.col("n_removed_lines") < F.col("n_lines"))
    )
    return _restore_document_columns(
        filtered.withColumn("document", F.col("document").withField("n_chars", n_chars))
    )


def keep_one_of_each_class(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    configure(spark)
    return drop_near_duplicates(documents)


def drop_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents contaminated with benchmark text."""
    return decontaminate(documents, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack documents. Returns one row per piece, with its token ids and position in a sequence."""
    configure(spark)
    return pack_for_training(documents)


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in `data_dir`, materialising each result in shared scratch storage."""
    staged = stage(stages[0](spark, read_texts(spark, data_dir), data_dir))
    for stage_fn in stages[1:]:
        previous = staged
        staged = stage(stage_fn(spark, repartition_for_compute(staged), data_dir))
        release_staged(previous)
    return staged
