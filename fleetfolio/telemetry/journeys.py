"""Sessionisation of vehicle readings into charging sessions and trips."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfolio.functions.columns import not_null
from fleetfolio.functions.utc import HOUR, to_micros, micros_between
from fleetfolio.operators.ordered import with_running_aggregates, plan_slices
from fleetfolio.operators.picking import max_per_key
from fleetfolio.operators.runs import RunSpec, collapse_runs
from fleetfolio.sources.scratch import stage
from fleetfolio.telemetry.events import UNKNOWN_STATION
from fleetfolio.telemetry.layers import EVENT_KEY

# Maximum gap between consecutive readings in one session, trip or visit.
MAX_GAP = timedelta(minutes=10)


def _elapsed_micros(earlier: Column, later: Column) -> Column:
    return micros_between(earlier["timestamp"], later["timestamp"])


def _collapse_vehicle_runs(
    readings: DataFrame, columns: list[str], spec: RunSpec
) -> DataFrame:
    """Collapse each vehicle's time-ordered events into runs, deduplicating by the greatest `columns` values."""
    readings = readings.filter(not_null(*EVENT_KEY))
    events = max_per_key(readings, ["timestamp", "vehicle_id"], columns)
    return collapse_runs(
        events, plan_slices(readings, ["vehicle_id"], ["timestamp"]), spec
    )


def build_charging_sessions(
    readings: DataFrame, max_gap: timedelta = MAX_GAP
) -> DataFrame:
    """Group consecutive charging readings at a known station into sessions, with energy by the trapezoid rule.

    A non-charging reading ends a session. Readings without a station neither extend nor end one.
    """
    spec = RunSpec(
        member=lambda row: row["is_charging"],
        continues=lambda a, b: (a["station_id"] == b["station_id"])
        & (_elapsed_micros(a, b) <= to_micros(max_gap)),
        steps={
            "energy_kwh": lambda a, b: (a["power_kw"] + b["power_kw"])
            / 2
            * (_elapsed_micros(a, b) / to_micros(HOUR))
        },
    )
    station_readings = readings.filter(F.col("station_id") != UNKNOWN_STATION)
    return _collapse_vehicle_runs(
        station_readings, ["is_charging", "station_id", "power_kw", "soc"], spec
    ).selectExpr(
        "vehicle_id",
        "first.timestamp AS started_at",
        "last.timestamp AS ended_at",
        "first.station_id",
        "length AS readings",
        "first.soc AS start_soc",
        "last.soc AS end_soc",
        "energy_kwh",
    )


def build_trips(readings: DataFrame, max_gap: timedelta = MAX_GAP) -> DataFrame:
    """Group consecutive non-charging readings into trips. Only charging or a gap over `max_gap` ends a trip."""
    spec = RunSpec(
        member=lambda row: ~row["is_charging"],
        continues=lambda a, b: _elapsed_micros(a, b) <= to_micros(max_gap),
        sums=["distance_delta_km"],
        maxima=["speed_kmh"],
    )
    columns = [
        "is_charging",
        "station_id",
        "driver_id",
        "speed_kmh",
        "distance_delta_km",
    ]
    return _collapse_vehicle_runs(readings, columns, spec).selectExpr(
        "vehicle_id",
        "first.timestamp AS started_at",
        "last.timestamp AS ended_at",
        "first.driver_id",
        "first.station_id AS from_station",
        "last.station_id AS to_station",
        "length AS readings",
        "distance_delta_km AS distance_km",
        "speed_kmh AS max_speed_kmh",
    )


def compute_peak_concurrency(charging_sessions: DataFrame) -> DataFrame:
    """Return each station's peak number of concurrent sessions and the time it was first reached.

    Session end times are inclusive, so a charger is released one microsecond after `ended_at`.
    """
    arrival = F.struct(
        F.unix_micros("started_at").alias("at"), F.lit(1).alias("change")
    )
    departure = F.struct(
        (F.unix_micros("ended_at") + 1).alias("at"), F.lit(-1).alias("change")
    )
    changes = stage(
        charging_sessions.select("station_id", F.inline(F.array(arrival, departure)))
        .groupBy("station_id", "at")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("arrivals"),
        )
    )
    occupancy = F.col("before") + F.col("net")
    return (
        with_running_aggregates(
            changes,
            plan_slices(changes, ["station_id"], ["at"]),
            sums={"before": F.col("net")},
        )
        .groupBy("station_id")
        .agg(
            F.sum("arrivals").alias("sessions"),
            F.max(occupancy).alias("peak_vehicles"),
            F.timestamp_micros(F.min_by("at", F.struct(-occupancy, "at"))).alias(
                "first_peak_at"
            ),
        )
    )


def estimate_battery_capacities(charging_sessions: DataFrame) -> DataFrame:
    """Estimate each vehicle's battery capacity from the energy and state of charge gained in usable sessions.

    Sessions that end at 100% are excluded, because cleaning clamps invalid values to 100.
    """
    start_soc = F.col("start_soc")
    end_soc = F.col("end_soc")
    energy = F.col("energy_kwh")
    is_usable = (
        (start_soc >= 0) & (start_soc < end_soc) & (end_soc < 100) & (energy > 0)
    )
    totals = charging_sessions.groupBy("vehicle_id").agg(
        F.count("*").alias("sessions"),
        F.count_if(is_usable).alias("usable_sessions"),
        F.sum(F.when(is_usable, energy).otherwise(0.0)).alias("energy_kwh"),
        F.sum(F.when(is_usable, end_soc - start_soc).otherwise(0)).alias("soc_gained"),
    )
    return totals.withColumn(
        "capacity_kwh", F.try_divide(100 * energy, F.col("soc_gained"))
    )
