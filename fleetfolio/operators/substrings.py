"""Multi-term literal substring search that avoids a cross join of texts and terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.operators.joins import lookup
from fleetfolio.operators.picking import min_per_key
from fleetfolio.sources.scratch import stage, stage_with_metrics


def count_texts_with_terms(
    documents: DataFrame, key: str, terms: DataFrame, anchor_chars: int = 8
) -> DataFrame:
    """For each document `key` and distinct `term`, count the `texts` that contain the term, as `hits`.

    Pairs with no matches and null or empty terms are omitted. Each term is indexed by one of its character n-grams,
    its *anchor*. Document n-grams are joined to the anchors to generate candidates, which `contains` then verifies.
    The anchor length is `anchor_chars`, halved until it fits the term, so only a few n-gram sizes are extracted
    regardless of the number of terms or their lengths.
    """
    anchors, metrics = stage_with_metrics(
        _select_anchors(terms, anchor_chars), sizes=F.collect_set(F.length("anchor"))
    )
    documents = stage(documents.select(key, "texts").filter(F.size("texts") > 0))
    ngrams = (
        _char_ngrams(F.concat_ws("", "texts"), F.lit(size))
        for size in metrics["sizes"] or [anchor_chars]
    )
    document_ngrams = documents.select(
        key, F.explode(F.concat(*ngrams)).alias("anchor")
    )
    candidates = lookup(document_ngrams, anchors, ["anchor"], "inner").drop("anchor")
    hits = F.size(F.filter("texts", lambda text: text.contains(F.col("term"))))
    return (
        lookup(candidates, documents, [key])
        .select(key, "term", hits.alias("hits"))
        .filter(F.col("hits") > 0)
    )


def _char_ngrams(text: Column, size: Column) -> Column:
    """Return the distinct character n-grams of length `size`."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.format_string("(?s)(?=(.{%d})).", size))
    )


def _select_anchors(terms: DataFrame, anchor_chars: int) -> DataFrame:
    """Select each term's `anchor`: the n-gram it shares with the fewest other terms, such as digits in a file name."""
    sizes = (anchor_chars >> shift for shift in range(anchor_chars.bit_length()))
    size = F.coalesce(*(F.when(F.length("term") >= size, size) for size in sizes))
    terms = terms.select("term").filter(F.col("term") != "").distinct()
    term_ngrams = terms.withColumn(
        "anchor", F.explode(_char_ngrams(F.col("term"), size))
    )
    ngram_counts = lookup(
        term_ngrams, term_ngrams.groupBy("anchor").count(), ["anchor"]
    )
    return min_per_key(ngram_counts, ["term"], ["count", "anchor"]).drop("count")
