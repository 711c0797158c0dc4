"""Extract field values from form templates.

A template is a list of elements. An element may have a `field_value` and `sections`, a list of nested
elements. Any other structure, such as a null element or a non-list template, is treated as having no fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfolio.functions.json_text import array_elements, member, string_value
from fleetfolio.functions.tagged import read_attributes

_TEXT_FIELD_SCHEMA = "field_value: STRUCT<S: STRING>"


def parse_stored_template(
    attrs: Column, attribute: str, field_schema: str = _TEXT_FIELD_SCHEMA
) -> Column:
    """Parse an item's template elements, reading only the fields in `field_schema`; null if it has no template list."""
    sections_schema = f"sections: STRUCT<L: ARRAY<STRUCT<M: STRUCT<{field_schema}>>>>"
    template_schema = (
        f"STRUCT<L: ARRAY<STRUCT<M: STRUCT<{field_schema}, {sections_schema}>>>>"
    )
    return read_attributes(attrs, {attribute: template_schema})[attribute]["L"]["M"]


def _build_texts_struct(fields: Column, sections: Column) -> Column:
    section_texts = F.flatten(F.array_compact(sections))
    return F.struct(
        F.array_compact(fields).alias("fields"),
        F.array_compact(section_texts).alias("sections"),
    )


def stored_texts(template: Column) -> Column:
    """Extract the strings from a `parse_stored_template` result as a struct of top-level `fields` and `sections`."""
    return _build_texts_struct(
        template["field_value"]["S"],
        F.transform(
            template, lambda element: element["sections"]["L"]["M"]["field_value"]["S"]
        ),
    )


def plain_texts(template: Column) -> Column:
    """Extract the same struct as `stored_texts` from a plain JSON template given as a variant."""

    def extract_field_values(parent: Column) -> Column:
        return F.transform(
            array_elements(parent),
            lambda element: string_value(member(element, "field_value")),
        )

    sections = F.transform(
        array_elements(template),
        lambda element: extract_field_values(member(element, "sections")),
    )
    return _build_texts_struct(extract_field_values(template), sections)


def count_containing(texts: Column, term: str) -> Column:
    """Count the strings that contain `term` as a literal, case-sensitive substring."""
    return F.zeroifnull(F.array_size(F.filter(texts, lambda text: text.contains(term))))
