"""Quality rules with thresholds calibrated to bound the false rejection rate, implemented entirely in Spark SQL.

All rules share one strictness level. Using labelled documents, each level in each stratum gets an exact binomial
test of the null hypothesis that it rejects too many good documents. Rejections are monotonic in strictness, so
within a stratum these are fixed-sequence tests that share one error budget; across strata the budget is split
by Bonferroni correction. The bound therefore holds for all certified levels simultaneously, and any may be
selected ("Learn then Test", Angelopoulos et al., 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfolio.functions.columns import alias_columns, any_of, let, evaluate_once
from fleetfolio.llm.corpus import (
    row_key,
    sanitise_text,
    unique_column_name,
    join_findings,
)
from fleetfolio.operators.joins import lookup
from fleetfolio.sources.scratch import stage, stage_with_metrics

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_BROADCAST_STRATA = 100_000


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose `part` / `whole` ratio exceeds a threshold interpolated from `mildest` to `strictest`."""

    name: str
    part: str
    whole: str
    mildest: float
    strictest: float

    def cutoff(self, strictness: Column) -> Column:
        return self.mildest + (self.strictest - self.mildest) * strictness

    def rejects(self, strictness: Column) -> Column:
        return (strictness > 0) & (
            F.col(self.part) > self.cutoff(strictness) * F.col(self.whole)
        )


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.15, 0.01),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.8, 0.15),
    QualityRule("capitals", "n_capitals", "word_chars", 0.8, 0.15),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 1.0, 0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 1.0, 0.3),
    QualityRule("word_length", "word_chars", "n_words", 30.0, 10.0),
)


@dataclass(frozen=True)
class FalseRejectionBound:
    """With probability `confidence`, the rules reject at most `false_rejection` of any stratum's good documents.

    The bound applies to documents that pass the base check, and assumes the labelled ones are a random sample.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1")

    def significance(self, num_strata: int) -> float:
        return (1 - self.confidence) / max(num_strata, 1)

    def fewest_labels(self, num_strata: int) -> int:
        """Return the minimum number of good documents a stratum needs to certify a level with no false rejections."""
        return ceil(log(self.significance(num_strata)) / log(1 - self.false_rejection))


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    bound: FalseRejectionBound = FalseRejectionBound(),
    rules: Sequence[QualityRule] = RULES,
    num_levels: int = 50,
) -> DataFrame:
    """Evaluate documents against thresholds calibrated on all `labels` (`doc_id`, `quality`: 1 good, 0 bad).

    Adds the `compute_quality_metrics` columns, the `strictness` selected for the document's stratum,
    `failed_rules`, and `kept`, which is true if the document passes the base check and every rule.

    Null is a regular value in the `strata` columns. Strata with too few labels are pooled, and the bound then applies
    to the pool; if no level can be certified, only the base check applies. Null labels are ignored, and an id with
    conflicting labels counts as good. Null and empty texts fail the base check, and texts are never truncated. Ids
    may be null or non-unique, duplicate rows get the same result, and empty input returns an empty result.
    """
    stratum = F.xxhash64(
        F.to_json(F.array(*(F.col(name).cast("string") for name in strata)))
    )
    metrics = stage(
        compute_quality_metrics(
            documents.select(row_key().alias("row"), stratum.alias("stratum"), "text")
        )
    )
    calibration = calibrate(_build_holdout(metrics, labels), bound, rules, num_levels)
    pooled_strictness = F.max(F.when(F.col("stratum").isNull(), F.col("strictness")))
    calibration, summary = stage_with_metrics(
        calibration.select("stratum", "strictness"),
        strata=F.count("*"),
        pooled=pooled_strictness,
    )

    join_key = unique_column_name(documents, "stratum")
    strictness_col = unique_column_name(documents, "strictness")
    calibration = calibration.toDF(join_key, strictness_col)
    joined = join_findings(
        documents.withColumn(join_key, stratum),
        metrics.drop("stratum").dropDuplicates(["row"]),
    )
    joined = joined.join(
        (
            F.broadcast(calibration)
            if summary["strata"] <= _MAX_BROADCAST_STRATA
            else calibration
        ),
        join_key,
        "left",
    )
    strictness = F.coalesce(strictness_col, F.lit(summary["pooled"] or 0.0))
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.rejects(strictness), rule.name) for rule in rules))
    )
    passes_checks = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return joined.withColumns(
        {"strictness": strictness, "failed_rules": failed_rules, "kept": passes_checks}
    ).drop(join_key, strictness_col)


def compute_quality_metrics(texts: DataFrame) -> DataFrame:
    """Replace `text` with the counts used by the quality rules. Words are split on ASCII whitespace.

    `n_lines` counts non-blank lines, `n_dup_lines` those that duplicate an earlier line, and `n_repeat_words` the
    words in trigrams that occur more than once in the text. `base_failed` flags documents rejected regardless of
    calibration: those with fewer than 50 words, or with more than half of their words repeated.
    """
    words, lines = F.col("words"), F.col("lines")
    derived_cols = {
        "words": F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0),
        "lines": F.split("text", "\n"),
        # Strip lowercase letters and whitespace, which never count as symbols, capitals or non-letters.
        "unusual": F.regexp_replace("text", r"[a-z\x20\x09-\x0D]+", ""),
    }
    tokenised = (
        texts.withColumn("text", sanitise_text())
        .withColumns(derived_cols)
        .withColumn("triples", _sorted_trigrams(words))
    )
    non_blank_lines = F.filter(lines, lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_lines": F.size(non_blank_lines),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(F.col("triples")),
    }
    counts_struct = F.struct(
        *alias_columns({name: count.cast("long") for name, count in counts.items()})
    )
    metrics = tokenised.select(
        *texts.drop("text").columns, F.inline(F.array(counts_struct))
    )
    return metrics.withColumn(
        "base_failed",
        (F.col("n_words") < 50) | (2 * F.col("n_repeat_words") > F.col("n_words")),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return the word trigrams with their position (`place`), sorted so that duplicates are adjacent."""
    num_trigrams = F.size(words) - 2
    shifted = (F.slice(words, offset, num_trigrams) for offset in (1, 2, 3))
    trigrams = F.arrays_zip(*shifted, F.sequence(F.lit(1), num_trigrams))
    return F.when(num_trigrams > 1, F.sort_array(trigrams)).cast(
        "ARRAY<STRUCT<a: STRING, b: STRING, c: STRING, place: INT>>"
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        current = trigrams[index]
        following = trigrams[index + 1]
        return (
            (current["c"] == following["c"])
            & (current["b"] == following["b"])
            & (current["a"] == following["a"])
        )

    def expand_to_word_positions(starts: Column) -> Column:
        return F.concat(
            starts,
            F.transform(starts, lambda pos: pos + 1),
            F.transform(starts, lambda pos: pos + 2),
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(trigrams) - 2), equals_next
    )
    start_pairs = F.transform(
        duplicate_indices,
        lambda index: F.array(trigrams[index]["place"], trigrams[index + 1]["place"]),
    )
    count = F.size(
        F.array_distinct(
            let(F.array_distinct(F.flatten(start_pairs)), expand_to_word_positions)
        )
    )
    return F.when(trigrams.isNull(), 0).otherwise(count)


def _build_holdout(metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return labelled documents that pass the base check, deduplicated because copies aren't independent samples."""
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    passed = metrics.filter(~F.col("base_failed")).select("*", "row.*").drop("row")
    labelled = lookup(passed, doc_labels, ["doc_id"], "inner")
    return labelled.groupBy(passed.drop("doc_id").columns).agg(
        F.max("good").alias("good")
    )


def calibrate(
    holdout: DataFrame,
    bound: FalseRejectionBound,
    rules: Sequence[QualityRule] = RULES,
    num_levels: int = 50,
) -> DataFrame:
    """Select a `strictness` for each `stratum` from document metrics and their `good` labels.

    Picks the certified level with the fewest misclassifications, taking the median of any ties to maximise the
    margin on both sides. Level 0 rejects nothing and needs no test. Small strata are pooled into the null stratum.
    Also returns the `cutoffs`, the `good`, `good_rejected` and `bad_rejected` counts, and the `p_value`.
    """
    level, good = F.col("level"), F.col("good")

    def passes_level(candidate_level: Column) -> Column:
        return ~any_of(rule.rejects(candidate_level / num_levels) for rule in rules)

    first_rejecting = F.size(
        F.filter(F.sequence(F.lit(0), F.lit(num_levels)), passes_level)
    )
    counts = holdout.withColumn("first_rejecting", first_rejecting).groupBy(
        "stratum", "first_rejecting"
    )
    counts = counts.agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"))
    counts = stage(
        counts.withColumn(
            "in_stratum", F.sum("good").over(Window.partitionBy("stratum"))
        )
    )
    # The Bonferroni correction counts only strata with enough labels to possibly pass, plus the pooled stratum.
    num_tests = (
        counts.filter(F.col("in_stratum") >= bound.fewest_labels(1))
        .select("stratum")
        .distinct()
        .count()
        + 1
    )
    effective_stratum = F.when(
        F.col("in_stratum") >= bound.fewest_labels(num_tests), F.col("stratum")
    ).alias("stratum")

    rejected = (F.col("first_rejecting") <= level).cast("long")
    level_stats = (
        counts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(num_levels))))
        .groupBy(effective_stratum, "level")
        .agg(
            F.sum("good").alias("good"),
            F.sum(good * rejected).alias("good_rejected"),
            F.sum(F.col("bad") * rejected).alias("bad_rejected"),
        )
        .withColumn(
            "p_value",
            evaluate_once(
                binomial_tail(F.col("good_rejected"), good, bound.false_rejection)
            ),
        )
    )
    certified = level_stats.filter(
        (level == 0) | (F.col("p_value") <= bound.significance(num_tests))
    )
    error_window = Window.partitionBy("stratum").orderBy(
        F.col("good_rejected") - F.col("bad_rejected")
    )
    best_levels = (
        certified.withColumn("rank", F.rank().over(error_window))
        .filter("rank = 1")
        .groupBy("stratum")
    )
    tied_levels = F.sort_array(
        F.collect_list(
            F.struct("level", "good", "good_rejected", "bad_rejected", "p_value")
        )
    )
    selected = best_levels.agg(
        tied_levels[((F.size(tied_levels) - 1) / 2).cast("int")].alias("chosen")
    ).select("stratum", "chosen.*")
    cutoffs = F.struct(
        *(
            F.when(level > 0, rule.cutoff(level / num_levels)).alias(rule.name)
            for rule in rules
        )
    )
    return selected.withColumns(
        {"strictness": level / num_levels, "cutoffs": cutoffs}
    ).drop("level")


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at `successes`. Terms are summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + log(probability / (1 - probability))
        )
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_prob_zero = trials * log(1 - probability)
    success_counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.exp(
        F.aggregate(
            success_counts,
            F.struct(log_prob_zero.alias("term"), log_prob_zero.alias("total")),
            add_term,
        )["total"]
    )
