"""Literal, case-sensitive search in the string values of form templates."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetfolio.forms.responses import (
    parse_detail_template,
    failure_reason,
    is_child_of,
    parse_page_documents,
    filter_documents,
)
from fleetfolio.forms.stores import BY_ID, StoreConfig
from fleetfolio.forms.templates import (
    count_containing,
    plain_texts,
    parse_stored_template,
    stored_texts,
)
from fleetfolio.functions.codec import canonical_document
from fleetfolio.functions.columns import let, not_null, evaluate_once
from fleetfolio.functions.json_text import may_contain, member
from fleetfolio.operators.joins import lookup
from fleetfolio.operators.ordered import with_row_number, plan_slices
from fleetfolio.operators.substrings import count_texts_with_terms
from fleetfolio.sources.outputs import write_json_lines
from fleetfolio.sources.scratch import stage, stage_with_metrics
from fleetfolio.sources.tables import replace_table

log = logging.getLogger(__name__)

NUM_SEGMENTS = 8
ATTACHMENT_NAME_PATTERN = r"F_[0-9]+\.(?:pdf|jpg|png)"


@dataclass(frozen=True)
class SearchResult:
    """Search `matches`, each with its full `doc`, and the `scanned` and `matched` document counts."""

    matches: DataFrame
    scanned: int
    matched: int

    def __str__(self) -> str:
        return f"scanned {self.scanned} documents, matched {self.matched}"


def _item_texts(store: StoreConfig, term: str | None = None) -> Column:
    """Extract a row's `stored_texts`. If `term` is given, skip parsing items that can't contain it."""
    attrs = F.col("attrs")
    attrs = attrs if term is None else F.when(may_contain(attrs, term), attrs)
    return let(parse_stored_template(attrs, store.template), stored_texts)


def _all_texts(store: StoreConfig) -> Column:
    return let(
        _item_texts(store), lambda texts: F.concat(texts["fields"], texts["sections"])
    )


def _any_field_contains(store: StoreConfig, term: str) -> Column:
    return count_containing(_item_texts(store, term)["fields"], term) > 0


def _segment_id() -> Column:
    return F.pmod("id", F.lit(NUM_SEGMENTS)).cast("int")


def _save_result(result: SearchResult, output_path: str) -> SearchResult:
    log.info("%s", result)
    if result.matched:
        write_json_lines(result.matches, "doc", output_path)
    return result


def search_store(
    items_df: DataFrame, term: str, output_path: str, store: StoreConfig = BY_ID
) -> SearchResult:
    """Run `find_in_store` and write the matches as JSON Lines. Writes nothing if there are no matches."""
    return _save_result(find_in_store(items_df, term, store), output_path)


def find_in_store(
    items_df: DataFrame, term: str, store: StoreConfig = BY_ID
) -> SearchResult:
    """Find the items that contain `term` in a top-level template field."""
    observation = Observation()
    filtered_df = (
        items_df.observe(observation, F.count("*").alias("scanned"))
        .filter(_any_field_contains(store, term))
        .select(store.key, store.document().alias("doc"))
    )
    matches_df, metrics = stage_with_metrics(filtered_df, matched=F.count("*"))
    return SearchResult(matches_df, observation.get["scanned"], metrics["matched"])


def search_pages(
    pages_df: DataFrame,
    form_types: Sequence[str],
    parent_id: int,
    term: str,
    output_path: str,
    errors_path: str,
) -> SearchResult:
    """Find child forms of the given types with `term` in a section. Repeated forms are not deduplicated.

    Matches, if any, are written as JSON Lines. Responses without a document array don't fail the search;
    if there are any, they are written to `errors_path` with their failure reason.
    """

    def is_match(document: Column) -> Column:
        section_texts = plain_texts(member(document, "decode_template"))["sections"]
        return is_child_of(document, form_types, parent_id) & (
            count_containing(section_texts, term) > 0
        )

    observation = Observation()
    documents = F.col("documents")
    results_df = (
        pages_df.withColumn("documents", parse_page_documents())
        .observe(
            observation, F.zeroifnull(F.sum(F.array_size(documents))).alias("scanned")
        )
        .select(
            "response_id",
            failure_reason(documents).alias("fault"),
            filter_documents(documents, is_match).alias("found"),
        )
        .select("response_id", "fault", F.inline_outer("found"))
        .filter(not_null("fault") | not_null("pos"))
        .select(
            "response_id",
            "pos",
            "fault",
            canonical_document(F.col("json")).alias("doc"),
        )
    )
    results_df, metrics = stage_with_metrics(
        results_df, matched=F.count("pos"), faults=F.count("fault")
    )
    if metrics["faults"]:
        log.warning(
            "%d responses held no array of documents; see %s",
            metrics["faults"],
            errors_path,
        )
        results_df.filter(not_null("fault")).select(
            "response_id", "fault"
        ).write.parquet(errors_path)
    matches_df = results_df.filter(not_null("pos")).drop("fault")
    return _save_result(
        SearchResult(matches_df, observation.get["scanned"], metrics["matched"]),
        output_path,
    )


def search_capped(
    items_df: DataFrame, term: str, max_per_segment: int, output_path: str
) -> DataFrame:
    """Search like `search_store`, but rank and keep only each segment's `max_per_segment` lowest ids (for broad terms)."""
    matches_df = stage(
        items_df.filter(_any_field_contains(BY_ID, term)).select(
            "id", _segment_id().alias("segment")
        )
    )
    ranked_df = with_row_number(
        matches_df, plan_slices(matches_df, ["segment"], ["id"]), "match_rank"
    )
    capped_df, metrics = stage_with_metrics(
        ranked_df.filter(F.col("match_rank") <= max_per_segment).withColumn(
            "match_rank", F.col("match_rank").cast("int")
        ),
        kept=F.count("*"),
    )
    if metrics["kept"]:
        write_json_lines(
            items_df.join(capped_df, "id", "left_semi").withColumn(
                "doc", BY_ID.document()
            ),
            "doc",
            output_path,
        )
    return capped_df


def compute_search_statistics(items_df: DataFrame, term: str) -> DataFrame:
    """Count scanned, searchable and matched items per segment, including empty segments. Segment -1 holds totals."""
    template = F.col("template")
    segment_stats_df = (
        items_df.withColumn(
            "template",
            evaluate_once(parse_stored_template(F.col("attrs"), BY_ID.template)),
        )
        .groupBy(_segment_id().alias("segment"))
        .agg(
            F.count("*").alias("scanned"),
            F.count(template).alias("searchable"),
            F.count_if(
                count_containing(stored_texts(template)["fields"], term) > 0
            ).alias("matched"),
        )
    )
    all_segments_df = items_df.sparkSession.range(NUM_SEGMENTS, numPartitions=1).select(
        _segment_id().alias("segment")
    )
    return (
        segment_stats_df.unionByName(all_segments_df, allowMissingColumns=True)
        .withColumn("segment", F.explode(F.array("segment", F.lit(-1))))
        .groupBy("segment")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in segment_stats_df.columns[1:]
            )
        )
    )


def search_all_sources(
    items_by_store: Mapping[StoreConfig, DataFrame], details_df: DataFrame, term: str
) -> DataFrame:
    """Find stored items and detail responses with `term` in a template field or section, with hit counts for each."""
    source_dfs = [
        store.labelled(
            items_df.filter(may_contain(F.col("attrs"), term)),
            evaluate_once(_item_texts(store)),
        )
        for store, items_df in items_by_store.items()
    ]
    source_dfs.append(
        details_df.filter(may_contain(F.col("body"), term)).select(
            F.lit("detail"),
            F.col("response_id").cast("string"),
            evaluate_once(let(parse_detail_template(), plain_texts)),
        )
    )
    return (
        reduce(DataFrame.union, source_dfs)
        .toDF("source", "item_key", "texts")
        .select(
            "source",
            "item_key",
            count_containing(F.col("texts.fields"), term).alias("field_hits"),
            count_containing(F.col("texts.sections"), term).alias("section_hits"),
        )
        .filter(F.col("field_hits") + F.col("section_hits") > 0)
    )


def run_saved_searches(
    items_df: DataFrame, searches_df: DataFrame, store: StoreConfig = BY_ID
) -> DataFrame:
    """Count matching text values per saved search (`term_id`, `term`) and item, omitting pairs with no hits."""
    documents_df = items_df.select(
        store.key, evaluate_once(_all_texts(store)).alias("texts")
    )
    hits_df = count_texts_with_terms(documents_df, store.key, searches_df)
    return lookup(hits_df, searches_df, ["term"], "inner").select(
        "term_id", store.key, "hits"
    )


def index_attachments(
    items_df: DataFrame, location: str, store: StoreConfig = BY_ID
) -> DataFrame:
    """Write and read back an inverted index from attachment name to items, with an item count per attachment.

    The index is sorted by `file_name`, so lookups can skip row groups using min/max statistics.
    """
    # File names contain no spaces, so a match can't span two of the concatenated values.
    file_names = F.regexp_extract_all(
        F.array_join(_all_texts(store), " "), F.lit(ATTACHMENT_NAME_PATTERN), 0
    )
    mentions_df = stage(
        items_df.select(F.explode(file_names).alias("file_name"), store.key)
        .groupBy("file_name", store.key)
        .agg(F.count("*").cast("int").alias("mentions"))
    )
    form_counts_df = mentions_df.groupBy("file_name").agg(
        F.count("*").alias("forms_sharing")
    )
    return replace_table(
        lookup(mentions_df, form_counts_df, ["file_name"]).orderBy(
            "file_name", store.key
        ),
        location,
    )
