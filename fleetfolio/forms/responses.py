"""Parse saved responses from the forms service into form rows. Failed or malformed responses yield no forms."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.codec import canonical_document
from fleetfolio.functions.columns import let, not_null, evaluate_once
from fleetfolio.functions.json_text import (
    member,
    parse_whole,
    string_value,
    get_raw_elements,
)
from fleetfolio.functions.numbers import digits_to_long, shortest_decimal
from fleetfolio.functions.utc import utc_date
from fleetfolio.operators.picking import max_per_key


def parse_listing_forms() -> Column:
    """Parse the `myforms` array of a listing response. Returns null if the body has no such array."""
    return parse_whole(F.col("body"), "STRUCT<myforms: ARRAY<VARIANT>>")["myforms"]


def parse_detail_template() -> Column:
    """Parse the template of a form detail response as a variant. Returns null if it is missing or JSON null."""
    detail = parse_whole(
        F.col("body"), "STRUCT<myform: STRUCT<decode_template: VARIANT>>"
    )
    return let(
        detail["myform"]["decode_template"],
        lambda value: F.when(~F.is_variant_null(value), value),
    )


def parse_page_documents() -> Column:
    """Parse a search page's documents from a top-level array or a `data` array. Returns null for any other body."""
    root_array = parse_whole(F.col("body"), "ARRAY<VARIANT>")
    data_array = parse_whole(F.col("body"), "STRUCT<data: ARRAY<VARIANT>>")["data"]
    return F.when(_is_array(), root_array).otherwise(data_array)


def _is_array() -> Column:
    return F.col("body").rlike(r"^\s*\[")


def filter_documents(
    documents: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Filter the output of `parse_page_documents`, returning the `pos`, `document` and raw `json` of each match.

    The predicate runs on variants. Raw JSON preserves numeric precision and is extracted only for pages with a match.
    """
    body = F.col("body")
    raw_elements = get_raw_elements(
        F.when(_is_array(), F.format_string('{"data":%s}', body)).otherwise(body),
        "data",
    )

    def build_matches(positions: Column, json_texts: Column) -> Column:
        def build_match(pos: Column) -> Column:
            return F.struct(
                pos.alias("pos"),
                documents[pos].alias("document"),
                F.get(json_texts, pos).alias("json"),
            )

        return F.transform(positions, build_match)

    match_positions = F.filter(
        F.transform(documents, lambda form, pos: F.when(predicate(form), pos)),
        lambda pos: pos >= 0,
    )
    return let(
        match_positions,
        lambda hits: F.when(
            F.size(hits) > 0, let(raw_elements, lambda raw: build_matches(hits, raw))
        ),
    )


def identifier_text(value: Column) -> Column:
    """Normalize a string or numeric id or code to a string. Returns null for other types."""
    value_type = F.schema_of_variant(value)
    return F.when(value_type == "DOUBLE", shortest_decimal(value.cast("double"))).when(
        value_type.rlike("^(STRING|BIGINT|DECIMAL)"), value.cast("string")
    )


def is_child_of(document: Column, form_types: Sequence[str], parent_id: int) -> Column:
    """Check whether a document's type is in `form_types` and its parent form is `parent_id`."""
    has_type = string_value(member(document, "type")).isin(*form_types)
    return has_type & (
        identifier_text(member(document, "parent_form_id")) == str(parent_id)
    )


def list_children(
    pages_df: DataFrame,
    form_types: Sequence[str],
    parent_id: int,
    limit: int,
    with_template: bool = True,
) -> DataFrame:
    """Return the latest version of each child form of the given types, ordered by id and capped at `limit`.

    A form is included only if its id, whether a JSON number or a string, consists solely of digits.
    """
    raw_id = member(F.col("document"), "id")
    id_text = F.when(
        F.schema_of_variant(raw_id).isin("STRING", "BIGINT"), raw_id.cast("string")
    )
    matches = let(
        parse_page_documents(),
        lambda forms: filter_documents(
            forms, lambda form: is_child_of(form, form_types, parent_id)
        ),
    )
    children_df = pages_df.select("response_id", F.inline_outer(matches)).withColumn(
        "id", digits_to_long(id_text)
    )
    latest_df = max_per_key(
        children_df.filter(not_null("id")), ["id"], ["response_id", "pos", "json"]
    )
    doc = canonical_document(
        F.col("json"), without=None if with_template else "decode_template"
    )
    return (
        latest_df.orderBy("id")
        .limit(limit)
        .select("id", "response_id", doc.alias("doc"))
    )


def failure_reason(content: Column) -> Column:
    """Return the reason a response lacks its expected `content`, or null if the content is present."""
    return (
        F.when(content.isNotNull(), None)
        .when(F.col("body").isNull(), "call_failed")
        .when(parse_whole(F.col("body"), "VARIANT").isNull(), "not_json")
        .otherwise("unexpected_shape")
    )


def count_daily_outcomes(
    responses_df: DataFrame, endpoint: str, content: Column
) -> DataFrame:
    """Count an endpoint's responses per UTC day and `outcome`, which is 'usable' or the `failure_reason`."""
    outcome = evaluate_once(F.coalesce(failure_reason(content), F.lit("usable")))
    return (
        responses_df.select(
            utc_date("fetched_at").alias("fetch_date"), outcome.alias("outcome")
        )
        .groupBy(F.lit(endpoint).alias("endpoint"), "fetch_date", "outcome")
        .agg(F.count("*").alias("responses"))
    )
