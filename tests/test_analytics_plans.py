"""Test the iterative, approximate and ML plans using brute-force results and holdout accuracy."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from fleetfolio.plans import analytics, ingest
from fleetfolio.plans.statements import render_sql
from fleetfolio.sources.inputs import EVENT_FIELDS
from tests import graph_model
from tests.support import (
    assert_rows_equal,
    read_input_records,
    query_duckdb,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture
def readings(data_dir):
    return read_input_records(data_dir, "ev_readings")


def test_published_messages_round_trip_to_readings(spark, data_dir, readings):
    parsed = []
    for vehicle_id, wire_timestamp, message in collect_tuples(
        ingest.telemetry_publish(spark, data_dir)
    ):
        event = json.loads(message)
        assert list(event) == list(EVENT_FIELDS)
        assert (event["vehicle_id"], event["timestamp"]) == (vehicle_id, wire_timestamp)
        if wire_timestamp:
            assert datetime.fromisoformat(wire_timestamp).isoformat() == wire_timestamp
            event["timestamp"] = datetime.fromisoformat(wire_timestamp).replace(
                tzinfo=UTC
            )
        parsed.append(tuple(event.values()))
    assert Counter(parsed) == Counter(tuple(row.values()) for row in readings)


def test_station_ranks_match_reference_pagerank(spark, data_dir, readings):
    stops = {
        (row["vehicle_id"], row["timestamp"], row["station_id"])
        for row in readings
        if row["is_charging"]
    }
    stops = sorted(
        stop for stop in stops if None not in stop and stop[2] != "UNKNOWN_STATION"
    )
    edges = [
        (prev[2], curr[2])
        for prev, curr in pairwise(stops)
        if prev[0] == curr[0] and prev[2] != curr[2]
    ]
    scores = graph_model.page_rank({stop[2] for stop in stops}, Counter(edges), 20)
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    expected = [
        (station, in_degree[station], out_degree[station], score)
        for station, score in scores.items()
    ]
    assert_rows_equal(analytics.station_flow_rank(spark, data_dir), expected)


def test_pools_match_reference_connected_components(spark, data_dir, readings):
    pairs = {
        (row["vehicle_id"], row["driver_id"]) for row in readings if row["vehicle_id"]
    }
    pools = graph_model.find_components(
        (("vehicle", vehicle), ("driver", driver) if driver else ("vehicle", vehicle))
        for vehicle, driver in pairs
    )
    expected = []
    for vehicle in {vehicle for vehicle, _ in pairs}:
        pool = pools["vehicle", vehicle]
        vehicles = [node_id for node_type, node_id in pool if node_type == "vehicle"]
        expected.append(
            (vehicle, min(vehicles), len(vehicles), len(pool) - len(vehicles))
        )
    assert_rows_equal(analytics.vehicle_driver_pools(spark, data_dir), expected)


def test_power_curves_match_polynomial_fits(spark, data_dir, readings):
    samples = defaultdict(set)
    for row in readings:
        if (
            not row["is_charging"]
            and 0 < row["speed_kmh"] <= 200
            and row["power_kw"] > 0
        ):
            sample = (
                row["speed_kmh"],
                row["power_kw"],
                row["vehicle_id"],
                row["timestamp"],
            )
            samples[row["make"], row["model"]].add(sample)
    expected = []
    for group_key, points in samples.items():
        speed, power = np.array([point[:2] for point in points]).T
        if len(set(speed)) >= 10:
            curve = np.polynomial.Polynomial.fit(speed, power, 2)
            rmse = np.sqrt(np.mean((curve(speed) - power) ** 2))
            expected.append(
                (
                    *group_key,
                    len(points),
                    *curve(np.array([30, 60, 100])).tolist(),
                    float(rmse),
                )
            )
    assert_rows_equal(analytics.power_curve_fit(spark, data_dir), expected)


def test_station_reach_approximates_exact_distinct_counts(spark, data_dir, readings):
    groups = defaultdict(list)
    for row in readings:
        if row["timestamp"]:
            day = row["timestamp"].date()
            for week in (day - timedelta(days=day.weekday()), None):
                groups[row["station_id"], week].append(row)
    result = collect_dicts(analytics.approx_station_reach(spark, data_dir))
    assert Counter((row["station_id"], row["week_start"]) for row in result) == Counter(
        list(groups)
    )
    within_tolerance = []
    for row in result:
        group = groups[row["station_id"], row["week_start"]]
        assert row["readings"] == len(group)
        for estimate_column, id_column in (
            ("vehicles", "vehicle_id"),
            ("drivers", "driver_id"),
        ):
            exact_count = len({reading[id_column] for reading in group} - {None})
            assert abs(row[estimate_column] - exact_count) <= (
                max(3, 0.15 * exact_count) if exact_count else 0
            )
            within_tolerance.append(
                abs(row[estimate_column] - exact_count) <= max(1, 0.05 * exact_count)
            )
    assert np.mean(within_tolerance) >= 0.95


def test_lag_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    _, hourly_lags = query_duckdb(
        data_dir,
        f"""SELECT date_trunc('hour', enqueued_at), list_sort(list(epoch_us(enqueued_at) - epoch_us(timestamp)))
        FROM ({render_sql("parsed_events")}) WHERE enqueued_at IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1""",
    )
    result = {
        row["arrival_hour"]: row
        for row in collect_dicts(analytics.approx_ingest_lag(spark, data_dir))
    }
    assert len(result) == len(hourly_lags)
    for hour, lags in hourly_lags:
        row = result[hour]
        assert (row["messages"], row["over_10_minutes"]) == (
            len(lags),
            sum(lag > 600e6 for lag in lags),
        )
        for column, quantile in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            assert row[column] in lags
            assert bisect_right(lags, row[column]) >= (quantile - 0.005) * len(lags)
            assert bisect_left(lags, row[column]) <= (quantile + 0.005) * len(lags)


def test_finds_heavy_hitter_vehicles_with_counts_within_tolerance(
    spark, data_dir, readings
):
    exact_counts = Counter(
        row["vehicle_id"] for row in readings if row["vehicle_id"] is not None
    )
    result = collect_tuples(analytics.approx_chatty_vehicles(spark, data_dir))
    assert {
        vehicle
        for vehicle, count in exact_counts.items()
        if count >= exact_counts.total() / 1000
    } <= {row[0] for row in result}
    for vehicle, estimate, total in result:
        assert total == exact_counts.total()
        assert (
            abs(estimate - exact_counts[vehicle])
            <= total / 2000
            <= exact_counts[vehicle]
        )


def test_charging_model_beats_base_rate_on_holdout_set(spark, data_dir):
    facts_clause = f"FROM ({render_sql('facts')}) WHERE timestamp"
    _, [(base_rate,)] = query_duckdb(
        data_dir, f"SELECT avg(is_charging::INT) {facts_clause} < '2025-03-10'"
    )
    columns = "timestamp, station_id, driver_id, vehicle_id, is_charging"
    _, holdout_rows = query_duckdb(
        data_dir, f"SELECT {columns} {facts_clause} >= '2025-03-10'"
    )
    predictions_df = analytics.charging_flag_model(spark, data_dir)
    assert_rows_equal(predictions_df.drop("p_charging"), holdout_rows)
    label, probability = np.array(
        collect_tuples(predictions_df, "is_charging", "p_charging")
    ).T
    assert np.all((0 <= probability) & (probability <= 1))
    assert np.mean((probability - label) ** 2) <= np.mean((base_rate - label) ** 2) / 4


def test_usage_segments_have_low_within_cluster_variance(spark, sample_dir):
    result = np.array(
        collect_tuples(
            analytics.vehicle_usage_segments(spark, sample_dir).drop("vehicle_id")
        )
    )
    features = result[:, :3]
    labels = result[:, 3].astype(int)
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert (
        np.sum((scaled_features - centroids[labels]) ** 2)
        <= np.sum(scaled_features**2) / 2
    )
    assert (
        np.mean(
            ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == labels
        )
        >= 0.95
    )


def test_demand_forecast_beats_previous_week_baseline(spark, sample_dir):
    forecast_df = analytics.station_demand_forecast(spark, sample_dir)
    actual, baseline, forecast = np.log1p(
        collect_tuples(forecast_df, "actual", "week_before", "forecast")
    ).T
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    assert np.sum((forecast - actual) ** 2) <= 0.9 * np.sum((baseline - actual) ** 2)
