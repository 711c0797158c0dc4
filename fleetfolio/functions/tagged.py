"""Encode and decode tagged JSON with a known schema using built-in Spark expressions.

The document store wraps each value in an object that names its type: {"S": "text"}, {"N": "12.5"},
{"BOOL": true}, {"NULL": true}, {"L": [...]} or {"M": {...}}. An item is a JSON object mapping attribute
names to such values. It is *readable* if it is well-formed JSON and every value is correctly tagged.
Documents of unknown schema and depth are handled by `fleetfolio.functions.codec`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from fleetfolio.functions.columns import let
from fleetfolio.functions.json_text import (
    may_be_too_deep,
    object_members,
    parse_whole,
    truncate_nesting,
)
from fleetfolio.functions.numbers import shortest_decimal, strip_trailing_zeros
from fleetfolio.functions.utc import format_iso, parse_iso

# Schema for reading only the text of a string or number attribute.
SCALAR_SCHEMA = "STRUCT<S: STRING, N: STRING>"

# Valid JSON already has balanced brackets, so it is correctly tagged if and only if it consists of these tokens.
_TAGGED_TOKENS_PATTERN = r"""(?x) ^\s*+ \{ (?: \s*+ (?:
      ,
    | "(?:[^"\\]++|\\.)*+" \s*+ :
    | \{ \s*+ "(?:
          S"    \s*+:\s*+ "(?:[^"\\]++|\\.)*+" \s*+ \}
        | M"    \s*+:\s*+ \{
        | L"    \s*+:\s*+ \[
        | N"    \s*+:\s*+ "[-+]?(?:\d++\.?\d*+|\.\d++)(?:[eE][-+]?\d++)?" \s*+ \}
        | BOOL" \s*+:\s*+ (?:true|false) \s*+ \}
        | NULL" \s*+:\s*+ true \s*+ \} )
    | [\]}] \s*+ \}
) )*+ \s*+ \} \s*+ \z"""

# Spark re-encodes control characters and unpaired surrogates, and sorts keys by UTF-16 code unit.
_SPARK_REENCODED_PATTERN = r"\\u(?:00[01]|[D-Fd-f])|[\x{E000}-\x{FFFF}]"


def null_unless_tagged(attrs: Column) -> Column:
    """Return `attrs` if every value is correctly tagged, otherwise null. JSON syntax is left to the parser."""
    return F.when(attrs.rlike(_TAGGED_TOKENS_PATTERN), attrs)


def read_attributes(attrs: Column, schemas: dict[str, str]) -> Column:
    """Parse the named attributes using their tagged schemas; null if the item is unreadable."""
    fields = ", ".join(
        f"{_quote_identifier(name)}: {schema}" for name, schema in schemas.items()
    )
    return let(
        null_unless_tagged(attrs),
        lambda item: parse_at_any_depth(item, f"STRUCT<{fields}>"),
    )


def parse_at_any_depth(text: Column, data_type: str) -> Column:
    """Parse with `parse_whole`, falling back to truncated nesting. Values hundreds of levels deep may be lost."""
    fallback = parse_whole(
        truncate_nesting(F.when(may_be_too_deep(text), text)), data_type
    )
    return F.coalesce(parse_whole(text, data_type), fallback)


def attribute_map(attrs: Column) -> Column:
    """Parse an item's attributes into a map of variants that round-trips through `serialise_item`.

    Null or malformed JSON yields an empty map. The result is null for the rare items that only the codec can rewrite.
    """
    parsed = object_members(parse_whole(attrs, "VARIANT"))
    empty_map = F.when(
        attrs.isNull() | ~may_be_too_deep(attrs),
        object_members(F.parse_json(F.lit("{}"))),
    )
    return F.when(
        attrs.isNull() | ~attrs.rlike(_SPARK_REENCODED_PATTERN),
        F.coalesce(parsed, empty_map),
    )


def serialise_item(attributes: Column) -> Column:
    """Serialise a map of tagged values as compact JSON with sorted keys."""
    return F.to_json(F.to_variant_object(attributes))


def with_scalars(attrs: Column, scalars: Column) -> Column:
    """Set string or number attributes on an item. `scalars` is an array of structs of `name` and JSON `value`.

    The result is null if the item or a value requires the codec, e.g. a number with an exponent.
    """

    def tag_scalar(scalar: Column) -> Column:
        name, value = scalar["name"], scalar["value"]
        number = F.regexp_replace(strip_trailing_zeros(value), r"^-0\z", "0")
        tagged_json = F.when(value.startswith('"'), F.format_string('{"S":%s}', value))
        tagged_json = tagged_json.when(
            value.rlike(r"^[-\d.]+\z"), F.format_string('{"N":"%s"}', number)
        )
        can_round_trip = ~F.concat(F.to_json(F.array(name)), value).rlike(
            _SPARK_REENCODED_PATTERN
        )
        return F.struct(name, F.parse_json(F.when(can_round_trip, tagged_json)))

    def merge_updates(updates: Column) -> Column:
        existing = let(null_unless_tagged(attrs), attribute_map)
        merged = F.map_zip_with(
            existing, updates, lambda _, old, new: F.coalesce(new, old)
        )
        return F.when(
            F.forall(F.map_values(updates), lambda value: value.isNotNull()),
            serialise_item(merged),
        )

    return let(F.map_from_entries(F.transform(scalars, tag_scalar)), merge_updates)


def scalar_text(tagged: Column) -> Column:
    """Return the text of a tagged string or number; null for any other tag."""
    return F.coalesce(tagged["S"], tagged["N"])


def encode_row(schema: StructType) -> Column:
    """Encode the columns in `schema` as one compact tagged item with sorted keys.

    Dates and timestamps become ISO-8601 strings. The store doesn't support NaN or infinity, so those become NULL.
    """
    row = F.struct(*(F.col(_quote_identifier(name)) for name in schema.names))
    return F.to_json(_encode_fields(row, schema), {"ignoreNullFields": "true"})


def decode_row(attrs: Column, schema: StructType) -> Column:
    """Decode an item into a struct of `schema`. Values that are missing or don't match their type become null."""
    item = read_attributes(
        attrs, {field.name: _tagged_schema(field.dataType) for field in schema}
    )
    return let(item, lambda parsed: _decode_fields(parsed, schema))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _encode_fields(row: Column, schema: StructType) -> Column:
    return F.struct(
        *(
            _encode_value(row[name], schema[name].dataType).alias(name)
            for name in sorted(schema.names)
        )
    )


def _encode_value(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | DateType():
            tag, content = "S", value.cast("string")
        case TimestampType():
            tag, content = "S", format_iso(value)
        case BooleanType():
            tag, content = "BOOL", value
        case DoubleType():
            tag, content = "N", shortest_decimal(value)
        case FloatType():
            tag = "N"
            content = shortest_decimal(value.cast("string").cast("double"))
        case IntegralType():
            tag, content = "N", value.cast("string")
        case DecimalType():
            tag = "N"
            content = strip_trailing_zeros(value.try_cast("string"))
        case ArrayType():
            tag = "L"
            content = F.transform(
                value, lambda element: _encode_value(element, data_type.elementType)
            )
        case MapType():
            keys = F.sort_array(F.map_keys(value))
            values = F.transform(
                keys, lambda key: _encode_value(value[key], data_type.valueType)
            )
            tag = "M"
            content = F.map_from_arrays(keys, values)
        case StructType():
            tag = "M"
            content = F.when(value.isNotNull(), _encode_fields(value, data_type))
        case _:
            raise TypeError(
                f"the document store has no tag for {data_type.simpleString()}"
            )
    return F.struct(content.alias(tag), F.when(content.isNull(), True).alias("NULL"))


def _tagged_schema(data_type: DataType) -> str:
    match data_type:
        case ArrayType():
            return f"STRUCT<L: ARRAY<{_tagged_schema(data_type.elementType)}>>"
        case MapType():
            return f"STRUCT<M: MAP<STRING, {_tagged_schema(data_type.valueType)}>>"
        case StructType():
            fields = ", ".join(
                f"{_quote_identifier(field.name)}: {_tagged_schema(field.dataType)}"
                for field in data_type
            )
            return f"STRUCT<M: STRUCT<{fields}>>"
        case BooleanType():
            return "STRUCT<BOOL: BOOLEAN>"
        case _:
            return SCALAR_SCHEMA


def _decode_fields(tagged: Column, schema: StructType) -> Column:
    fields = (
        _decode_value(tagged[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return F.when(tagged.isNotNull(), F.struct(*fields))


def _decode_value(tagged: Column, data_type: DataType) -> Column:
    match data_type:
        case ArrayType():
            return F.transform(
                tagged["L"],
                lambda element: _decode_value(element, data_type.elementType),
            )
        case MapType():
            return F.transform_values(
                tagged["M"], lambda _, value: _decode_value(value, data_type.valueType)
            )
        case StructType():
            return _decode_fields(tagged["M"], data_type)
        case BooleanType():
            return tagged["BOOL"]
        case TimestampType():
            return parse_iso(tagged["S"])
        case _:
            return scalar_text(tagged).try_cast(data_type)
