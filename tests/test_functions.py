"""Test column expressions on edge-case values. The malformed JSON is synthetic."""

import json
import random
import struct
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetfolio.functions import json_text, numbers, tagged, utc
from tests.support import collect_tuples

X = "x"


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"{X} {data_type}")
    return [row[0] for row in collect_tuples(df, column_fn(F.col(X)).alias("result"))]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parse_iso_returns_utc_or_null_for_invalid_input(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    valid_cases = {
        "2025-03-09T12:00:00": noon,
        "2025-03-09T02:30:00.5": noon - timedelta(hours=9.5, seconds=-0.5),
        "2025-03-09T12:00:00.0000019Z": noon + timedelta(microseconds=1),
        "2025-03-09T14:00:00+02:00": noon,
        "2025-03-09 06:30-0530": noon,
        "2025-03-09T12:00:00,25": noon + timedelta(seconds=0.25),
        "2025-03-09": noon - timedelta(hours=12),
    }
    invalid_inputs = [
        "2025",
        "12:30",
        "now",
        "2025-03-32T08:00:00",
        "2025-03-09T12:00:00\n",
        "",
        None,
    ]
    assert_cases(spark, utc.parse_iso, valid_cases | dict.fromkeys(invalid_inputs))


def test_calendar_parts_and_iso_format_match_python(spark):
    rng = random.Random(0)
    timestamps = [
        datetime(1900, 1, 1, tzinfo=UTC) + timedelta(days=rng.uniform(0, 60_000))
        for _ in range(200)
    ]
    timestamps += [
        datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 120_000, UTC),
    ]
    assert evaluate(spark, utc.format_iso, timestamps, "timestamp") == [
        t.replace(tzinfo=None).isoformat() for t in timestamps
    ]
    assert evaluate(spark, utc.week_start, timestamps, "timestamp") == [
        t.date() - timedelta(t.weekday()) for t in timestamps
    ]
    df = spark.createDataFrame([(t,) for t in [*timestamps, None]], "time timestamp")
    assert collect_tuples(df.withColumns(utc.calendar_parts("time")).drop("time")) == [
        *(
            (
                t.date(),
                t.hour,
                t.minute,
                t.second,
                f"{t:%A}",
                t.month,
                t.year,
                t.weekday() > 4,
            )
            for t in timestamps
        ),
        (*[None] * 7, False),
    ]


def test_lenient_and_strict_integer_key_parsing(spark):
    overflow = str(2**63)
    lenient_cases = {
        " 42": 42,
        "0042": 42,
        "42abc": 42,
        "42.9": 42,
        "+7": 7,
        "-7x": -7,
        "- 7": 0,
        "x7": 0,
        None: 0,
    }
    assert_cases(
        spark,
        numbers.leading_integer,
        {**lenient_cases, overflow: None, f"-{overflow}": -(2**63)},
    )
    strict_cases = {"0" * 30 + "42": 42, str(2**63 - 1): 2**63 - 1}
    assert_cases(
        spark,
        numbers.digits_to_long,
        strict_cases | dict.fromkeys([" 42", "42\n", "-1", "4.0", "٤٢", "", overflow]),
    )


def test_shortest_decimal_matches_python(spark):
    rng = random.Random(0)
    values = [
        120.0,
        0.1,
        -2.5,
        1e7,
        1e-4,
        1e21,
        2e23,
        123456789.125,
        2.82879384806159e17,
        100.001,
    ]
    for _ in range(300):
        values.append(
            round(rng.uniform(-1, 1), rng.randrange(1, 17))
            * 10 ** rng.randrange(-9, 12)
        )
    expected = [format(Decimal(repr(value + 0.0)).normalize(), "f") for value in values]
    assert evaluate(spark, numbers.shortest_decimal, values, "double") == expected
    assert evaluate(
        spark, numbers.shortest_decimal, [-0.0, float("nan"), float("-inf")], "double"
    ) == ["0", None, None]


def test_shortest_decimal_round_trips_at_any_magnitude(spark):
    values = [
        value
        for (value,) in struct.iter_unpack("d", random.Random(0).randbytes(4000))
        if value - value == 0
    ]
    decimal_strings = evaluate(spark, numbers.shortest_decimal, values, "double")
    assert list(map(float, decimal_strings)) == values
    assert set("".join(decimal_strings)) <= set("-.0123456789")


def test_parse_whole_requires_complete_json_of_expected_type(spark):
    malformed = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},"b":2',
        '{"a":1',
        '{"a":1,}',
    ]
    not_json = ["{'a':1}", '{"a":NaN}', '{"a":1,"b":"\\x"}', "", " ", None]
    non_objects = ['[{"a":1}]', "null", "1", '""', '"{}"']
    valid_cases = {
        ' {"a":1}\n': {"a": 1},
        '{"a":1,"a":2}': {"a": 2},
        '{"A":1}': {"a": None},
        '{"a":"1"}': {"a": None},
    }
    cases = valid_cases | dict.fromkeys(malformed + not_json + non_objects)
    assert_cases(
        spark, lambda text: json_text.parse_whole(text, "STRUCT<a: INT>"), cases
    )


def test_json_types(spark):
    cases = {
        '"1"': "string",
        "true": "boolean",
        "null": "null",
        "[]": "array",
        "{}": "object",
        "nope": None,
    }
    cases |= dict.fromkeys(["1", "-1.5", "1e999", "9" * 50], "number")
    assert_cases(
        spark,
        lambda text: json_text.json_type(json_text.parse_whole(text, "VARIANT")),
        cases,
    )


JSON_KEYS = st.sampled_from(
    ["S", "N", "L", "M", "NULL", "0", "\uffff", "🔧"]
) | st.text(max_size=4)
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.integers(-(10**9), 10**9).map(lambda n: n / 64)
    | st.text()
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children, max_size=3),
)


def test_typed_rows_round_trip_through_tagged_encoding(spark):
    schema = (
        "text string, `a.b` bigint, small float, amount decimal(20, 9), flag boolean, day date, time timestamp, "
        "list array<struct<z: double, S: string>>, map map<string, array<int>>"
    )
    scalars = (
        "12",
        -(2**63),
        0.1,
        Decimal("1e-9"),
        False,
        date(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30, 0, 1, UTC),
    )
    df = spark.createDataFrame(
        [(*scalars, [(1e22, ""), None], {"a": [], "b": [1, None]}), (None,) * 9], schema
    )
    items_df = df.select(tagged.encode_row(df.schema).alias("item"))
    populated_item, null_item = (
        json.loads(item) for (item,) in collect_tuples(items_df)
    )
    assert list(populated_item) == sorted(populated_item)
    assert (populated_item["small"], populated_item["amount"]) == (
        {"N": "0.1"},
        {"N": "0.000000001"},
    )
    assert list(null_item.values()) == [{"NULL": True}] * 9
    assert collect_tuples(
        items_df.select(tagged.decode_row(F.col("item"), df.schema).alias("row")),
        "row.*",
    ) == collect_tuples(df)


def test_encode_row_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="binary"):
        tagged.encode_row(spark.createDataFrame([], "bytes binary").schema)


def test_parse_whole_rejects_json_envelope_injection(spark):
    cases = {'{"a":1}': True, '{"a":1}],"complete":true} junk': False}
    assert_cases(
        spark,
        lambda text: json_text.parse_whole(text, "STRUCT<a: INT>").isNotNull(),
        cases,
    )


def test_get_raw_value_preserves_number_literals_and_key_order(spark):
    raw_values = [
        '{"b":2e23,"a":[1.50,"1|","|\\"",null]}',
        '"{\\"a\\":1}"',
        '"|"',
        "-1E400",
        "false",
    ]
    cases = {f'{{"v": {value}}}': value for value in raw_values}
    null_or_malformed = [
        '{"v":null}',
        '{"v":01}',
        '{"v":{1:2}}',
        '{"v":1} 2',
        '{"v":1.}',
    ]
    assert_cases(
        spark,
        lambda text: json_text.get_raw_value(text, "v"),
        cases | dict.fromkeys(null_or_malformed),
    )
