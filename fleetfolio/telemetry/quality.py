"""Data quality audits for records altered or dropped by cleaning, watermarking and deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import (
    is_null_or_empty,
    concat_matching_names,
    not_null,
    evaluate_once,
)
from fleetfolio.functions.json_text import json_type, object_members, parse_whole
from fleetfolio.functions.utc import (
    fortnight_index,
    to_micros,
    micros_between,
    midnight,
    utc_date,
    within_fortnights,
)
from fleetfolio.operators.joins import join_null_safe
from fleetfolio.operators.ordered import (
    with_running_aggregates,
    plan_slices,
    with_previous_non_null,
)
from fleetfolio.operators.repeats import (
    KEY_HASH_COLUMN,
    mark_duplicate_candidates,
    find_duplicate_hashes,
)
from fleetfolio.operators.rules import count_rule_matches
from fleetfolio.sources.inputs import EVENT_FIELDS
from fleetfolio.sources.scratch import stage, stage_with_metrics
from fleetfolio.sources.tables import replace_table
from fleetfolio.telemetry.events import (
    clean_events,
    build_cleaning_rules,
    decode_message_bodies,
    parse_events,
)
from fleetfolio.telemetry.layers import ALLOWED_LATENESS, EVENT_KEY
from fleetfolio.telemetry.star import GRAIN, get_distinct_fact_keys


def _decode_bodies_strict(messages: DataFrame) -> DataFrame:
    """Decode each message body into `raw_json`, which is null for invalid UTF-8."""
    return messages.withColumn(
        "raw_json", F.try_validate_utf8(F.col("value").cast("string"))
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add each message's uncleaned fields and a `verdict` holding its most severe validation error, or 'ok'."""
    verdict = (
        F.when(F.col("is_corrupt"), "corrupt")
        .when(F.col("is_mistyped"), "mistyped")
        .when(F.col("timestamp").isNull(), "no_time")
        .when(is_null_or_empty(F.col("vehicle_id")), "no_vehicle")
        .otherwise("ok")
    )
    return parse_events(_decode_bodies_strict(messages)).select(
        *messages.columns, verdict.alias("verdict"), *EVENT_FIELDS
    )


def quarantine_messages(messages: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid messages, unmodified and with their verdict, to `quarantine_path`. Return all verdicts."""
    is_invalid = F.col("verdict") != "ok"
    validated = stage(
        validate_messages(messages).withColumn(
            "value", F.when(is_invalid, F.col("value"))
        )
    )
    replace_table(
        validated.filter(is_invalid).select(*messages.columns, "verdict"),
        quarantine_path,
    )
    return validated.select("arrival_seq", "verdict", *EVENT_FIELDS)


def count_daily_rule_matches(messages: DataFrame) -> DataFrame:
    """Count the messages repaired by each cleaning rule, per UTC arrival date."""
    events = parse_events(decode_message_bodies(messages, ["enqueued_at"]))
    counts = count_rule_matches(
        events.withColumn("arrival_date", utc_date("enqueued_at")),
        build_cleaning_rules(),
        ["arrival_date"],
    )
    return counts.withColumnRenamed("rows", "messages")


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each observed top-level field and JSON type, whether the field is declared, and when it was seen."""
    fields = object_members(parse_whole(F.col("raw_json"), "VARIANT"))
    return (
        _decode_bodies_strict(messages)
        .select("enqueued_at", F.explode(fields).alias("field", "content"))
        .groupBy("field", json_type(F.col("content")).alias("json_type"))
        .agg(
            F.col("field").isin(*EVENT_FIELDS).alias("declared"),
            F.count("*").alias("messages"),
            F.min("enqueued_at").alias("first_seen"),
            F.max("enqueued_at").alias("last_seen"),
        )
    )


def extract_event_times(messages: DataFrame) -> DataFrame:
    """Return the arrival metadata, `vehicle_id` and event `timestamp` of messages with a parseable timestamp."""
    arrival_columns = ["arrival_seq", "enqueued_at"]
    events = parse_events(
        decode_message_bodies(messages, arrival_columns),
        {name: EVENT_FIELDS[name] for name in EVENT_KEY},
    )
    event_times = events.select(
        *arrival_columns,
        "vehicle_id",
        evaluate_once(F.col("timestamp")).alias("timestamp"),
    )
    return event_times.filter(not_null("timestamp"))


def find_late_messages(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return messages the watermark could drop: those at least `lateness` behind the latest event time so far."""
    event_times = stage(extract_event_times(messages).drop("enqueued_at"))
    slice_plan = plan_slices(event_times, [], ["arrival_seq"])
    return (
        with_running_aggregates(
            event_times, slice_plan, maxima={"newest_before": F.col("timestamp")}
        )
        .withColumn("behind_us", micros_between("timestamp", "newest_before"))
        .filter(F.col("behind_us") >= to_micros(lateness))
    )


def detect_fast_clocks(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Find vehicles whose clocks run ahead of the broker's, and count the on-time messages they make late.

    One future-dated event advances the watermark for the whole fleet. A message counts in `victims` if it reached
    the broker within `lateness`, yet lags that event, the latest seen before it, by `lateness` or more.
    """
    event_times = stage(extract_event_times(messages))
    skew_us = micros_between("enqueued_at", "timestamp")
    skewed_vehicles = (
        event_times.filter(skew_us > 0)
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("early_messages"), F.max(skew_us).alias("max_ahead_us"))
    )
    slice_plan = plan_slices(event_times, [], ["arrival_seq"])
    late_counts = (
        with_running_aggregates(
            event_times,
            slice_plan,
            maxima={"newest": F.struct("timestamp", "vehicle_id")},
        )
        .filter(
            (-skew_us < to_micros(lateness))
            & (micros_between("timestamp", "newest.timestamp") >= to_micros(lateness))
        )
        .groupBy(F.col("newest.vehicle_id").alias("vehicle_id"))
        .agg(F.count("*").alias("victims"))
    )
    return join_null_safe(
        skewed_vehicles, late_counts, ["vehicle_id"], "left"
    ).withColumn("victims", F.zeroifnull("victims"))


def reconcile_layers(
    messages: DataFrame, recovered: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count raw rows, distinct events, distinct facts and facts already in `readings`, per event date."""
    bodies = decode_message_bodies(messages).withColumn("is_streamed", F.lit(True))
    bodies = bodies.unionByName(
        recovered.select("raw_json", F.lit(False).alias("is_streamed"))
    )
    event_date = utc_date("timestamp")
    incoming, metrics = stage_with_metrics(
        clean_events(bodies, ["is_streamed"])
        .groupBy(GRAIN)
        .agg(
            F.count_if("is_streamed").alias("streamed"),
            F.count_if(~F.col("is_streamed")).alias("backfilled"),
        ),
        periods=F.collect_set(fortnight_index(event_date)),
    )
    period_readings = readings.filter(
        within_fortnights(F.col("timestamp"), metrics["periods"], midnight)
    )
    loaded_keys = get_distinct_fact_keys(period_readings).withColumn(
        "loaded", F.lit(True)
    )
    raw_counts = [F.sum(name).alias(name) for name in ("streamed", "backfilled")]
    return (
        join_null_safe(incoming, loaded_keys, GRAIN, "left")
        .groupBy(EVENT_KEY)
        .agg(
            *raw_counts,
            F.count("*").alias("facts"),
            F.count("loaded").alias("already_loaded"),
        )
        .groupBy(event_date.alias("event_date"))
        .agg(
            *raw_counts,
            F.count("*").alias("silver_keys"),
            *(F.sum(name).alias(name) for name in ("facts", "already_loaded")),
        )
    )


def find_duplicate_events(readings: DataFrame) -> DataFrame:
    """Return duplicated events with their number of distinct variants and the columns that differ."""
    value_columns = [name for name in readings.columns if name not in EVENT_KEY]
    keyed = readings.filter(not_null(*EVENT_KEY))
    # Duplicates are rare, so use key hashes to select candidates before comparing column by column.
    duplicate_hashes = stage(find_duplicate_hashes(keyed, EVENT_KEY))
    marked = mark_duplicate_candidates(keyed, EVENT_KEY, duplicate_hashes).filter(
        not_null(KEY_HASH_COLUMN)
    )
    # Both aggregations group by the hash, so they reuse the join's shuffle unless the join splits a skewed key.
    candidates = marked.join(
        duplicate_hashes.hint("merge"), KEY_HASH_COLUMN, "left_semi"
    )
    variants = candidates.groupBy(KEY_HASH_COLUMN, *readings.columns).count()
    # Wrap each column in a struct so that min and max treat null as a distinct value instead of skipping it.
    differs = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in value_columns
    }
    return (
        variants.groupBy(KEY_HASH_COLUMN, *EVENT_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            concat_matching_names(differs).alias("differing"),
        )
        .filter(F.col("copies") > 1)
        .drop(KEY_HASH_COLUMN)
    )


def repair_odometers(readings: DataFrame) -> DataFrame:
    """Forward-fill zero odometer readings per vehicle, and flag valid values below the previous valid one."""
    readings = readings.filter(not_null(*EVENT_KEY))
    events = readings.groupBy(EVENT_KEY).agg(F.max("odo_km").alias("odo_km"))
    valid_km = F.when(F.col("odo_km") > 0, F.col("odo_km"))
    return with_previous_non_null(
        events,
        plan_slices(readings, ["vehicle_id"], ["timestamp"]),
        "last_good",
        valid_km,
    ).select(
        *events.columns,
        F.coalesce(valid_km, "last_good").alias("repaired_km"),
        F.coalesce(valid_km < F.col("last_good"), F.lit(False)).alias("rolled_back"),
    )
