"""Strict JSON parsing and type checks on the parsed values."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetfolio.functions.columns import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Envelope field names are randomised so that the input can't collide with them.
_FOUND, _COMPLETE = (f"f{uuid4().hex[:12]}" for _ in range(2))

_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?!\s*+:)"
# Spark's parser is limited to 1,000 nesting levels, so deeper JSON is parsed in layers of this depth.
_LAYER_DEPTH = 400

# JSON types keyed by the first two letters of the SQL type that Spark infers for a value.
_JSON_TYPES = (
    "ST:string,BI:number,DE:number,DO:number,BO:boolean,VO:null,AR:array,OB:object"
)


def parse_checked(text: Column, data_type: str) -> Column:
    """Parse one complete JSON value into a struct of `value` and `mistyped`.

    `value` is null unless the entire input is a single value matching the top-level type of `data_type`.
    A field with a type mismatch becomes null and sets `mistyped`.

    Spark stops parsing after the first value, so it would accept malformed trailing content. To detect it, the
    input is wrapped in an envelope whose last field is reached only if nothing is left over.
    """
    envelope = F.concat(
        F.lit(f'{{"{_FOUND}":['), text, F.lit(f'],"{_COMPLETE}":true}}')
    )
    parsed = F.from_json(
        envelope,
        f"{_FOUND} ARRAY<{data_type}>, {_COMPLETE} BOOLEAN, misfit STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        value = F.when(
            result[_COMPLETE] & (F.size(result[_FOUND]) == 1), result[_FOUND][0]
        )
        return F.struct(
            value.alias("value"), result["misfit"].isNotNull().alias("mistyped")
        )

    return let(parsed, unwrap)


def parse_whole(text: Column, data_type: str) -> Column:
    """Parse `text` as one complete JSON value of `data_type`; null on failure."""
    return parse_checked(text, data_type)["value"]


def may_be_too_deep(text: Column) -> Column:
    return F.octet_length(text) > 4 * _LAYER_DEPTH


def truncate_nesting(text: Column) -> Column:
    """Empty deeply nested containers so that Spark can parse JSON of any depth. Malformed JSON stays malformed.

    Each such container is buffered on a stack while open and validated separately when it closes.
    """

    def consume_token(state: Column, token: Column) -> Column:
        depth, layers = state["depth"], state["layers"]
        is_opening = token.isin("{", "[")
        is_closing = token.isin("}", "]")
        top_layer = F.concat(layers[0], token)
        placeholder = F.when(F.try_parse_json(top_layer).isNull(), "!").otherwise(
            F.concat(top_layer.substr(1, 1), token)
        )

        def pop_and_push(pop_count: int, layer: Column) -> Column:
            return F.concat(
                F.array(layer), F.slice(layers, pop_count + 1, F.size(layers))
            )

        layers = (
            F.when(
                is_opening & ((depth + 1) % _LAYER_DEPTH == 0), pop_and_push(0, token)
            )
            .when(
                is_closing & (depth % _LAYER_DEPTH == 0) & (depth > 0),
                pop_and_push(2, F.concat(layers[1], placeholder)),
            )
            .otherwise(pop_and_push(1, top_layer))
        )
        return F.struct(
            (depth + is_opening.cast("int") - is_closing.cast("int")).alias("depth"),
            layers.alias("layers"),
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf'(?s)(?:"{_STRING_TAIL_PATTERN}|[^"\[\]{{}}]++)++|.'), 0
    )
    initial_state = F.struct(F.lit(0), F.array(F.lit(""))).cast(
        "STRUCT<depth: INT, layers: ARRAY<STRING>>"
    )
    return F.aggregate(
        tokens,
        initial_state,
        consume_token,
        lambda state: F.when(state["depth"] == 0, state["layers"][0]),
    )


def _parse_with_markers(text: Column, data_type: str, path: tuple[str, ...]) -> Column:
    """Parse with strings encoded as "|text" and numbers as "digits|" to avoid lossy conversion to double."""
    for name in reversed(path):
        data_type = f"STRUCT<`|{name}`: {data_type}>"
    value = parse_whole(
        F.regexp_replace(
            text, rf'"((?:[^"\\]++|\\.)*+)"|({_NUMBER_PATTERN})', '"$2|$1"'
        ),
        data_type,
    )
    for name in path:
        value = value[f"|{name}"]
    return value


def _strip_markers(value: Column) -> Column:
    container = F.regexp_replace(
        value, rf'(")\|({_STRING_TAIL_PATTERN})|"([^|]++)\|"', "$1$2$3"
    )
    return (
        F.when(
            value.startswith("|"), F.to_json(F.substr(value, F.lit(2)).cast("variant"))
        )
        .when(value.endswith("|"), F.substring_index(value, "|", 1))
        .otherwise(container)
    )


def get_raw_value(text: Column, *path: str) -> Column:
    """Return the value at `path` as raw JSON; null if it is missing or null, or if `text` is malformed.

    Unlike a variant, the result preserves key order and full numeric precision.
    """
    return let(_parse_with_markers(text, "STRING", path), _strip_markers)


def get_raw_elements(text: Column, *path: str) -> Column:
    """Return each element of the array at `path` as raw JSON. See `get_raw_value`."""
    return F.transform(_parse_with_markers(text, "ARRAY<STRING>", path), _strip_markers)


def get_raw_member(text: Column, name: Column) -> Column:
    """Return the top-level member named by the `name` column as raw JSON. See `get_raw_value`."""
    entries = F.map_entries(_parse_with_markers(text, "MAP<STRING, STRING>", ()))
    matches = F.filter(
        entries, lambda entry: entry["key"] == F.concat(F.lit("|"), name)
    )
    return let(F.try_element_at(matches, F.lit(-1))["value"], _strip_markers)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if missing."""
    return F.try_element_at(
        F.str_to_map(F.lit(_JSON_TYPES)), F.substring(F.schema_of_variant(value), 1, 2)
    )


def member(value: Column, name: str) -> Column:
    """Return an object member as a variant; null if it is missing or `value` is not an object."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def object_members(value: Column) -> Column:
    """Return an object as a map from names to variants; null for any other variant."""
    return value.try_cast("map<string, variant>")


def array_elements(value: Column) -> Column:
    """Return an array's elements as variants; null for any other variant."""
    return value.try_cast("array<variant>")


def string_value(value: Column) -> Column:
    """Return the value of a JSON string; null for any other variant."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def may_contain(text: Column, term: str) -> Column:
    """Cheaply prefilter raw JSON for strings containing `term`. May give false positives, but no false negatives."""
    return text.contains(term) | text.contains("\\")
