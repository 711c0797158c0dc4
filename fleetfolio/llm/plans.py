"""Predefined queries that run the corpus operators on a directory of tables. Long values are reported as hashes."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.llm.corpus import read_table, read_texts
from fleetfolio.llm.decontamination import find_contamination
from fleetfolio.llm.html_extraction import extract_main_text
from fleetfolio.llm.jaccard_join import cluster_near_duplicates
from fleetfolio.llm.language_model import score_documents, train_language_model
from fleetfolio.llm.line_dedup import remove_common_blocks
from fleetfolio.llm.packing import pack_documents
from fleetfolio.llm.quality import apply_quality_rules
from fleetfolio.llm.secret_scan import SECRET_PATTERNS, find_secrets
from fleetfolio.llm.substring_dedup import remove_repeated_passages
from fleetfolio.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Folds are deterministic, and null ids belong to none."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus and a unigram baseline."""
    documents = read_texts(spark, data_dir)
    held_out = in_fold(7, 2)
    model = train_language_model(documents.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences, using a model trained on 80% of the labels."""
    documents = read_texts(spark, data_dir)
    held_out = in_fold(5, 0)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "sentences"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules calibrated for its language."""
    evaluated = apply_quality_rules(
        read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "strictness", failed_rules
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_texts(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with earlier documents."""
    deduplicated = remove_common_blocks(read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", "source_ids", "text"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edge count, using a Jaccard threshold of 0.8 on five-word shingles."""
    clusters = cluster_near_duplicates(read_texts(spark, data_dir))
    return clusters.select("doc_id", "class_id", "n_links", "n_copies", "class_size")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matched item ids."""
    contamination = find_contamination(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    n_items = F.size("item_ids").cast("long").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's secrets. The counts and hash cover plaintext secrets only; `spans` covers all.

    A span is the full regex match, so for an assignment it starts at the key name.
    """

    def to_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        rank = F.array_position(F.lit(list(SECRET_PATTERNS)), kind)
        return F.struct(
            start, rank, end, F.concat_ws(":", kind, start, end).alias("spelt")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.array_distinct(F.sort_array(F.transform(secrets, to_span))["spelt"]), ","
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["layers"]) == 0
    )
    return find_secrets(read_texts(spark, data_dir)).select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        "fully_decoded",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-grams, and hash the remaining words."""
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return remove_repeated_passages(read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack into 4,096-token sequences with the default tokenizer, loaded from `tokenizer_dir` or $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(documents, tokenizer_file, EOS_TOKEN_ID, by_word=True)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")
