"""Data quality checks for each telemetry layer."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.operators.joins import find_orphans
from fleetfolio.plans.warehouse import LOAD_TIME
from fleetfolio.sources.inputs import read_input, read_repartitioned
from fleetfolio.sources.scratch import new_scratch_path
from fleetfolio.telemetry import gold, quality, serving, star


def payload_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every message without repairing it, and quarantine the invalid ones."""
    messages = read_repartitioned(spark, data_dir, "ev_messages")
    return quality.quarantine_messages(messages, new_scratch_path(spark, "quarantine"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types in the messages, including those not captured by the declared schema."""
    return quality.detect_schema_drift(
        read_repartitioned(spark, data_dir, "ev_messages")
    )


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily matches for each cleaning rule."""
    return quality.count_daily_rule_matches(
        read_repartitioned(spark, data_dir, "ev_messages")
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the late messages that the watermark could drop."""
    return quality.find_late_messages(
        read_repartitioned(spark, data_dir, "ev_messages")
    )


def fast_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles whose clock skew advances the watermark past other vehicles' on-time messages."""
    return quality.detect_fast_clocks(
        read_repartitioned(spark, data_dir, "ev_messages")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between layers by event date, accounting for dropped rows."""
    backfill, readings = (
        read_input(spark, data_dir, name) for name in ("ev_backfill", "ev_readings")
    )
    return quality.reconcile_layers(
        read_repartitioned(spark, data_dir, "ev_messages"), backfill, readings
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate events as identical or conflicting."""
    return quality.find_duplicate_events(read_input(spark, data_dir, "ev_readings"))


def odometer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing odometer values and flag readings that decrease."""
    return quality.repair_odometers(read_input(spark, data_dir, "ev_readings"))


def driver_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the SCD Type 2 history for duplicate keys, gaps, overlaps and an invalid number of current versions."""
    return star.DRIVER_DIMENSION.audit(read_input(spark, data_dir, "driver_history"))


def fact_vehicle_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the facts whose vehicle is missing from the serving layer's vehicle dimension."""
    facts = star.get_distinct_fact_keys(read_input(spark, data_dir, "ev_readings"))
    return find_orphans(
        facts, read_input(spark, data_dir, "served_vehicles"), ["vehicle_id"]
    )


def star_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows that a join on each foreign key would drop or duplicate.

    Vehicle and driver keys are checked against the stored dimensions. Station and time have no stored table here.
    """
    readings, history = (
        read_input(spark, data_dir, name) for name in ("ev_readings", "driver_history")
    )
    served_vehicles = read_input(spark, data_dir, "served_vehicles")
    return serving.check_referential_integrity(
        replace(
            gold.derive_star_schema(readings, history, LOAD_TIME),
            dim_vehicle=served_vehicles,
        )
    )


def serving_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strings that exceed the warehouse's column widths."""
    return serving.find_width_violations(read_input(spark, data_dir, "ev_readings"))
