"""Test the generic operators against brute-force results on small random tables with key skew and edge cases."""

import math
import random
from collections import Counter
from itertools import count, groupby, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetfolio.operators import fitting, graphs, nearby, ordered
from fleetfolio.operators.as_of import join_as_of
from fleetfolio.operators.joins import join_null_safe, lookup, find_orphans
from fleetfolio.operators.keys import with_surrogate_keys
from fleetfolio.operators.picking import (
    deduplicate_within_batches,
    max_per_key,
    min_per_key,
)
from fleetfolio.operators.quantiles import exact_percentiles
from fleetfolio.operators.runs import RunSpec, collapse_runs
from fleetfolio.operators.substrings import count_texts_with_terms
from tests import form_model, graph_model
from tests.support import assert_rows_equal, timestamp_at, collect_tuples

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Simulate a large table: every shuffle partition is big enough for adaptive query execution to split it.
SPLIT_PARTITIONS_CONF = {
    **MANY_PARTITIONS_CONF,
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
}
SEQUENCE_SCHEMA = "key string, place int, value int"


@pytest.fixture(params=range(2))
def chance(request):
    return random.Random(request.param)


@pytest.fixture
def sequences(chance):
    """Return (key, place, value) rows, grouped by key and ordered by place."""
    keys = sorted(
        chance.choices(["hot", "", None, "a", "b"], [20, 8, 8, 1, 1], k=300), key=str
    )
    return [
        (key, position, chance.choice([None, *range(-2, 9)]))
        for position, key in enumerate(keys)
    ]


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def test_deduplication_keeps_null_keys_and_sorts_nulls_first(spark):
    df = spark.createDataFrame(
        [(None, 1, 5), (None, None, 9), ("a", 1, None), ("a", 1, 0), ("A", 2, 2)],
        SEQUENCE_SCHEMA,
    )
    assert_rows_equal(
        max_per_key(df, ["key"], ["place", "value"]),
        [(None, 1, 5), ("a", 1, 0), ("A", 2, 2)],
    )
    assert_rows_equal(
        min_per_key(df, ["key"], ["place"], keep_rest=True),
        [(None, None, 9), ("a", 1, None), ("A", 2, 2)],
    )
    assert_rows_equal(
        deduplicate_within_batches(df.coalesce(1), ["key"]),
        [(None, 1, 5), ("a", 1, None), ("A", 2, 2)],
    )


def test_null_keys_in_joins(spark):
    left_df = spark.createDataFrame([("a", 1), ("", 2), (None, 3)], "key string, x int")
    right_df = spark.createDataFrame(
        [("a", 4), ("b", 5), (None, 6)], "key string, y int"
    )
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert_rows_equal(
        joined_df, [("a", 1, 4), ("", 2, None), (None, 3, 6), ("b", None, 5)]
    )
    assert_rows_equal(
        lookup(left_df, right_df, ["key"]),
        [("a", 1, 4), ("", 2, None), (None, 3, None)],
    )
    assert_rows_equal(find_orphans(left_df, right_df, ["key"]), [("", 2)])


def test_surrogate_keys_are_unique_compact_and_independent_of_partitioning(spark):
    keys, multi_partition_keys = (
        dict(
            collect_tuples(
                with_surrogate_keys(
                    spark.range(0, 50_000, 1, num_partitions), "key", ["id"], 99
                )
            )
        )
        for num_partitions in (1, 7)
    )
    assert keys == multi_partition_keys
    assert len(set(keys.values())) == 50_000
    assert 99 < min(keys.values()) and max(keys.values()) < 500_000


def test_running_aggregates_carry_across_slices(spark, sequences):
    df = spark.createDataFrame(sequences, SEQUENCE_SCHEMA)
    slice_plan = ordered.plan_slices(df, ["key"], ["place"])
    assert len(slice_plan.cuts) > 10
    expected = []
    for sequence in group_by_key(sequences):
        for index, row in enumerate(sequence):
            prior_values = [
                value for _, _, value in sequence[:index] if value is not None
            ]
            expected.append(
                (
                    *row,
                    sum(prior_values),
                    max(prior_values, default=None),
                    prior_values[-1] if prior_values else None,
                    index + 1,
                )
            )
    value_col = F.col("value")
    assert_rows_equal(
        ordered.with_running_aggregates(
            df, slice_plan, {"sum": value_col}, {"max": value_col}
        ),
        [row[:5] for row in expected],
    )
    assert_rows_equal(
        ordered.with_previous_non_null(df, slice_plan, "last", value_col),
        [(*row[:3], row[5]) for row in expected],
    )
    assert_rows_equal(
        ordered.with_row_number(df, slice_plan, "number"),
        [(*row[:3], row[6]) for row in expected],
    )


def test_slice_plan_can_be_reused_on_different_data(spark, sequences):
    slice_plan = ordered.plan_slices(
        spark.createDataFrame(sequences, SEQUENCE_SCHEMA), [], ["place"]
    )
    other_rows = [("new", None, 0), *sequences[::47], ("new", 10**6, 0)]
    numbered_df = ordered.with_row_number(
        spark.createDataFrame(other_rows, SEQUENCE_SCHEMA), slice_plan, "number"
    )
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(other_rows, 1)],
    )


@pytest.mark.parametrize("min_slice_rows", ["1", "25", "1000"])
def test_runs_are_merged_across_slices(spark, settings, sequences, min_slice_rows):
    settings(
        {
            ordered.MIN_SLICE_ROWS_SETTING: min_slice_rows,
            "spark.sql.shuffle.partitions": "40",
        }
    )
    sequences = [row for row in sequences if row[2] is not None]
    expected = []
    for sequence in group_by_key(sequences):
        runs = [[sequence[0]]]
        for prev_row, row in pairwise(sequence):
            if prev_row[2] > -2 and row[2] > -2 and row[1] - prev_row[1] <= 2:
                runs[-1].append(row)
            else:
                runs.append([row])
        for run in (run for run in runs if run[0][2] > -2):
            values = [row[2] for row in run]
            area = float(sum(prev * curr for prev, curr in pairwise(values)))
            expected.append(
                (run[0][0], run[0][1], run[-1][1], len(run), sum(values), area)
            )
    run_spec = RunSpec(
        member=lambda row: row["value"] > -2,
        continues=lambda prev, curr: curr["place"] - prev["place"] <= 2,
        sums=["value"],
        steps={"area": lambda prev, curr: prev["value"] * curr["value"]},
    )
    df = spark.createDataFrame(sequences, SEQUENCE_SCHEMA)
    runs = collapse_runs(df, ordered.plan_slices(df, ["key"], ["place"]), run_spec)
    assert_rows_equal(
        runs.selectExpr(
            "key", "first.place AS start", "last.place", "length", "value", "area"
        ),
        expected,
    )


def test_exact_percentiles(spark, sequences):
    expected = []
    for sequence in group_by_key(row for row in sequences if row[2] is not None):
        values = sorted(row[2] for row in sequence)
        expected.append(
            (
                sequence[0][0],
                *(
                    values[-(-len(values) * percentile // 100) - 1]
                    for percentile in (1, 50, 100)
                ),
            )
        )
    df = spark.createDataFrame(sequences, SEQUENCE_SCHEMA)
    assert_rows_equal(
        exact_percentiles(df, ["key"], "value", {"low": 1, "median": 50, "top": 100}),
        expected,
    )


@pytest.mark.parametrize("max_listed_versions", [0, 256])
def test_as_of_join_with_gaps_nested_overlaps_and_ties(
    spark, chance, max_listed_versions
):
    versions = []
    for _ in range(120):
        start = chance.randrange(100)
        end = chance.choice(
            [start + length for length in (-1, 0, 1, 1, 2, 2, 3, 5, 30)]
            + [None] * (start > 80)
        )
        key = chance.choice(["hot", "hot", "hot", "a", "b", None])
        versions.append(
            (
                key,
                timestamp_at(start),
                None if end is None else timestamp_at(end),
                chance.choice([None, *range(50)]),
            )
        )
    events = [
        (key, timestamp_at(half_minutes / 2))
        for key in ("hot", "a", "b", "unknown", None)
        for half_minutes in range(-2, 280)
    ]
    events += [("hot", None), events[50]]
    expected = []
    for key, event_time in events:
        valid_versions = [
            v
            for v in versions
            if key
            and event_time
            and v[0] == key
            and v[1] <= event_time
            and (not v[2] or event_time < v[2])
        ]
        latest_version = max(
            valid_versions,
            key=lambda v: (v[1], -1 if v[3] is None else v[3]),
            default=[None],
        )
        expected.append((key, event_time, latest_version[-1]))
    joined_df = join_as_of(
        spark.createDataFrame(events, "key string, time timestamp"),
        spark.createDataFrame(
            versions, "key string, since timestamp, until timestamp, value int"
        ),
        "key",
        "time",
        ("since", "until"),
        ["value"],
        max_listed_versions,
    )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize(
    "layout",
    [MANY_PARTITIONS_CONF, SPLIT_PARTITIONS_CONF],
    ids=["many tasks", "split tasks"],
)
def test_connected_components_converges_quickly_on_long_chains_and_hubs(
    spark, settings, monkeypatch, chance, layout
):
    call_counter = count(1)
    original_stage = graphs.stage

    def counting_stage(df):
        assert next(call_counter) <= 12
        return original_stage(df)

    monkeypatch.setattr(graphs, "stage", counting_stage)
    settings(layout)
    nodes = [f"{chance.choice('aé\uffff🔧')}\0{number}" for number in range(900)]
    edges = [
        *pairwise(nodes[:400]),
        *((nodes[400], node) for node in nodes[400:700]),
        (nodes[0], nodes[1]),
    ]
    edges += [tuple(chance.sample(nodes[700:], 2)) for _ in range(90)]
    expected = [
        (node, min(component))
        for node, component in graph_model.find_components(edges).items()
        if node != min(component)
    ]
    assert_rows_equal(
        graphs.connected_components(
            spark.createDataFrame(edges, "node string, other string")
        ),
        expected,
    )


def test_ancestry_of_deep_chains_cycles_and_orphans(spark):
    parents = {0: None, **{node: node - 1 for node in range(1, 300)}}
    parents |= {
        500: 500,
        501: 500,
        600: 601,
        601: 602,
        602: 600,
        603: 602,
        700: 9999,
        701: 700,
    }
    parents |= dict.fromkeys(range(1000, 1200), 17)
    nodes_df = spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    assert_rows_equal(
        graphs.resolve_ancestry(nodes_df), form_model.expected_ancestry(parents)
    )


@pytest.mark.parametrize("link_count", [0, 40])
def test_page_rank_with_dangling_and_isolated_nodes(spark, link_count):
    rng = random.Random(0)
    weights = Counter((rng.randrange(8), rng.randrange(12)) for _ in range(link_count))
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    scores_df = graphs.page_rank(spark.range(15).toDF("node"), edges_df, 7)
    assert_rows_equal(scores_df, graph_model.page_rank(range(15), weights, 7).items())


def test_page_rank_splits_hubs_and_does_not_reshuffle_edges(
    spark, settings, monkeypatch
):
    plans, original_stage = [], graphs.stage

    def recording_stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().initialPlan())
        return original_stage(df)

    def get_shuffled_columns(plan):
        exchange_columns = (
            set(plan.schema().fieldNames()) if plan.nodeName() == "Exchange" else set()
        )
        children = plan.children()
        return exchange_columns.union(
            *(
                get_shuffled_columns(children.apply(index))
                for index in range(children.size())
            )
        )

    monkeypatch.setattr(graphs, "stage", recording_stage)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    weights = {(0, node): node for node in range(1, 40)} | {
        (node, node // 2): 1 for node in range(1, 30)
    }
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()],
        "source long, target long, weight long",
    )
    scores_df = graphs.page_rank(
        spark.range(45).toDF("node"), edges_df, 7, links_per_task=16
    )
    assert_rows_equal(scores_df, graph_model.page_rank(range(45), weights, 7).items())
    shuffled_columns = set().union(*map(get_shuffled_columns, plans))
    assert "score" in shuffled_columns and "share" not in shuffled_columns


def test_radius_search_handles_pole_antimeridian_and_colocated_points(spark, chance):
    coordinates = [(44.0, 0.5)] * 12 + [
        (89.96 + chance.random() / 25, chance.uniform(-180, 180)) for _ in range(40)
    ]
    coordinates += [
        (chance.random() / 10, chance.choice([-1, 1]) * (180 - chance.random() / 20))
        for _ in range(60)
    ]

    def haversine_km(point1, point2):
        (lat1, lon1), (lat2, lon2) = np.radians([point1, point2])
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 12742 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))

    pairs = [
        (i, j, haversine_km(coordinates[i], coordinates[j]))
        for i, j in permutations(range(len(coordinates)), 2)
    ]
    points_df = spark.createDataFrame(
        [(i, *point) for i, point in enumerate(coordinates)],
        "id int, lat double, lon double",
    )
    result_df = nearby.find_pairs_within_radius(points_df, 3.0, points_per_shard=5)
    assert_rows_equal(
        result_df.selectExpr("point.id AS one", "other.id", "distance_km"),
        [p for p in pairs if p[2] <= 3],
    )


@pytest.mark.parametrize("anchor_chars", [1, 8])
def test_substring_search_matches_terms_literally(spark, chance, anchor_chars):
    def random_string(length_limit):
        return "".join(chance.choices("aA.%\n\0é🔧", k=chance.randrange(length_limit)))

    documents = [
        (key, [random_string(30) for _ in range(chance.randrange(4))])
        for key in range(40)
    ]
    terms = (
        [random_string(5) for _ in range(60)]
        + ["", None]
        + ["".join(texts)[5:20] for _, texts in documents]
    )
    valid_terms = set(terms) - {"", None}
    counts = [
        (key, term, sum(term in text for text in texts))
        for key, texts in documents
        for term in valid_terms
    ]
    matches_df = count_texts_with_terms(
        spark.createDataFrame([*documents, (99, None)], "key int, texts array<string>"),
        "key",
        spark.createDataFrame([(term,) for term in terms], "term string"),
        anchor_chars,
    )
    assert_rows_equal(matches_df, [row for row in counts if row[2]])


def test_quadratic_fit_is_accurate_on_narrow_input_range(spark):
    points = [
        (None, x, 3 + 2 * x + 0.5 * x * x)
        for x in (150 + step / 100 for step in range(12))
    ]
    df = spark.createDataFrame(
        [*points, ("few", 1.0, 1.0), ("few", 2.0, 5.0)],
        "key string, x double, y double",
    )
    curves_df = fitting.fit_quadratics(df, ["key"], "x", "y")
    [(key, samples, prediction, rmse)] = collect_tuples(
        curves_df,
        "key",
        "samples",
        fitting.evaluate_quadratic(F.col("curve"), 30),
        "rmse",
    )
    assert (key, samples, prediction, rmse) == (
        None,
        12,
        pytest.approx(513),
        pytest.approx(0, abs=1e-6),
    )


@pytest.mark.parametrize("distinct", [1, 2, 4, 5])
def test_no_cluster_is_empty_given_enough_distinct_points(spark, distinct):
    points = [(0.1, 0.1)] * 200 + [
        (0.1 + 10.0**-step, 0.1) for step in range(distinct - 1)
    ]
    clustered_df = fitting.assign_clusters(
        spark.createDataFrame(points, "x double, y double"), ["x", "y"], 4, "cluster"
    )
    assignments = set(collect_tuples(clustered_df, "x", "cluster"))
    assert len(assignments) == distinct
    assert {cluster for _, cluster in assignments} == set(range(min(distinct, 4)))


def test_non_finite_and_overflowing_values_are_clustered_with_the_mean(spark):
    values = [-10.0, 0.0, 10.0, float("nan"), float("inf"), 1e308]
    clustered_df = fitting.assign_clusters(
        spark.createDataFrame(list(zip(values)), "x double"), ["x"], 3, "cluster"
    )
    assert sorted(Counter(collect_tuples(clustered_df, "cluster")).values()) == [
        1,
        1,
        4,
    ]


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ((), [0.5, 0.5]),
        ((True, True), [1.0, 1.0]),
        ((False, False), [0.0, 0.0]),
        ((False, True), [0.0, 1.0]),
    ],
)
def test_tree_probability_with_degenerate_training_data(spark, labels, expected):
    values = [float("-inf"), float("nan")]
    training_df = spark.createDataFrame(
        list(zip(values, labels)), "x double, flag boolean"
    )
    scoring_df = spark.createDataFrame([(value,) for value in values], "x double")
    assert [
        p
        for (p,) in collect_tuples(
            fitting.with_tree_probability(scoring_df, training_df, ["x"], "flag", "p"),
            "p",
        )
    ] == expected
