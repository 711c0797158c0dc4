"""The telemetry wire format, and the rules that turn a raw event into a clean reading.

All transformations are projections, so they work on both batch and streaming DataFrames and never drop rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import is_null_or_empty, evaluate_once
from fleetfolio.functions.json_text import parse_checked
from fleetfolio.functions.utc import format_iso, parse_iso
from fleetfolio.operators.rules import (
    CleaningRule,
    apply_rules,
    cap,
    fill_blank,
    fill_null,
    floor,
    overwrite,
)
from fleetfolio.sources.inputs import EVENT_FIELDS, to_ddl_schema

UNKNOWN_STATION = "UNKNOWN_STATION"

# Defaults for missing station attributes and other missing values.
STATION_DEFAULTS = {
    "station_name": "Unknown Station",
    "station_power_kw": 0,
    "station_lat": 0.0,
    "station_lon": 0.0,
}
VALUE_DEFAULTS = {
    "station_id": UNKNOWN_STATION,
    "make": "Unknown Make",
    "model": "Unknown Model",
    "year": 2020,
    "battery_kwh": 50,
    "odo_km": 0.0,
    "speed_kmh": 0.0,
    "soc": 50,
    "power_kw": 0.0,
    "distance_delta_km": 0.0,
    "is_charging": False,
}


def build_cleaning_rules() -> list[CleaningRule]:
    station_id = F.col("station_id")
    is_unknown_station = is_null_or_empty(station_id) | (station_id == UNKNOWN_STATION)
    fill_rules = {
        name: fill_blank if data_type == "STRING" else fill_null
        for name, data_type in EVENT_FIELDS.items()
    }
    return [
        *(
            overwrite(name, is_unknown_station, default)
            for name, default in STATION_DEFAULTS.items()
        ),
        cap("soc", 100),
        floor("odo_km", 0.0),
        floor("speed_kmh", 0.0),
        *(
            fill_rules[name](name, default)
            for name, default in (STATION_DEFAULTS | VALUE_DEFAULTS).items()
        ),
        fill_blank("vin", F.concat(F.lit("VIN_UNKNOWN_"), "vehicle_id")),
        fill_blank("driver_name", F.concat(F.lit("Unknown Driver "), "driver_id")),
    ]


def decode_message_bodies(
    messages: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Decode each message's `value` into a `raw_json` string. Invalid UTF-8 bytes become replacement characters."""
    return messages.select(
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw_json"),
        *passthrough_columns,
    )


def parse_events(
    bodies: DataFrame, fields: Mapping[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Parse `fields` from `raw_json` into columns without cleaning, and add `is_corrupt` and `is_mistyped` flags.

    A body that is not a single complete JSON object is flagged as corrupt, and all its fields are null. A numeric
    or boolean field with the wrong type is set to null and flagged as mistyped. String fields accept any value
    as its JSON text, and unparseable timestamps become null.
    """
    timestamp_fields = [
        name for name, data_type in fields.items() if data_type.upper() == "TIMESTAMP"
    ]
    wire_schema = to_ddl_schema({**fields, **dict.fromkeys(timestamp_fields, "STRING")})
    parsed = bodies.withColumn(
        "_parsed",
        evaluate_once(parse_checked(F.col("raw_json"), f"STRUCT<{wire_schema}>")),
    )
    return (
        parsed.selectExpr(
            "*",
            "_parsed.value.*",
            "_parsed.value IS NULL AS is_corrupt",
            "_parsed.mistyped AS is_mistyped",
        )
        .drop("_parsed")
        .withColumns({name: parse_iso(F.col(name)) for name in timestamp_fields})
    )


def clean_events(
    bodies: DataFrame,
    passthrough_columns: Sequence[str] = (),
    fields: Mapping[str, str] = EVENT_FIELDS,
) -> DataFrame:
    """Parse and clean each `raw_json` into one reading, followed by `passthrough_columns`.

    `fields` may extend the standard event fields; the extra fields are parsed but have no defaults.
    """
    return apply_rules(parse_events(bodies, fields), build_cleaning_rules()).select(
        *fields, *passthrough_columns
    )


def clean_messages(
    messages: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    return clean_events(
        decode_message_bodies(messages, passthrough_columns), passthrough_columns
    )


def serialize_reading() -> Column:
    """Serialize a reading as JSON, with fields in schema order, explicit nulls and a UTC timestamp with no offset."""
    fields = (
        format_iso(name).alias(name) if name == "timestamp" else name
        for name in EVENT_FIELDS
    )
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def to_messages(readings: DataFrame) -> DataFrame:
    """Convert readings to unkeyed messages in the vehicles' wire format, for replay into a topic."""
    return readings.select(serialize_reading().cast("binary").alias("value"))
