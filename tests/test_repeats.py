"""Test duplicate key detection that avoids shuffling rows with unique keys. All readings are synthetic."""

import pytest

from fleetfolio.operators import repeats
from fleetfolio.operators.repeats import (
    KEY_HASH_COLUMN,
    mark_duplicate_candidates,
    find_duplicate_hashes,
)
from fleetfolio.telemetry import quality
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    create_bulk_readings_df,
    create_readings_df,
    count_shuffled_rows,
)


@pytest.mark.parametrize("words, marked_rows", [(repeats._WORDS, 2002), (1, 11_002)])
def test_marks_all_duplicates_even_when_filter_is_saturated(
    spark, monkeypatch, words, marked_rows
):
    monkeypatch.setattr(repeats, "_WORDS", words)
    df = (
        spark.range(-1, 10_000)
        .union(spark.range(-1, 1000))
        .selectExpr("nullif(id, -1) AS key")
    )
    marked_df = mark_duplicate_candidates(
        df, ["key"], find_duplicate_hashes(df, ["key"])
    )
    assert marked_df.count() == 11_002
    assert marked_df.dropna(subset=KEY_HASH_COLUMN).count() == marked_rows
    assert (
        marked_df.dropna(subset=KEY_HASH_COLUMN)
        .filter("key IS NULL OR key < 1000")
        .count()
        == 2002
    )


def test_conflict_audit_shuffles_full_rows_only_for_duplicates(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    conflicts_df = quality.find_duplicate_events(
        create_bulk_readings_df(spark, 5000, {}, {"soc": 1})
    )
    assert count_shuffled_rows(conflicts_df, "vin") == 3
    assert_rows_equal(conflicts_df, [("v1", timestamp_at(0), 3, 2, "soc")])


def test_saturated_filter_adds_no_false_conflicts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_WORDS", 1)
    conflicts_df = quality.find_duplicate_events(
        create_bulk_readings_df(spark, 2000).union(create_bulk_readings_df(spark, 500))
    )
    assert_rows_equal(
        conflicts_df, [("v1", timestamp_at(minute), 2, 1, "") for minute in range(500)]
    )


def test_heavily_duplicated_event_triggers_skew_join(spark, settings, capsys):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 20_000, 1, 8).crossJoin(
        create_readings_df(spark, {}, {"vin": None}).hint("broadcast")
    )
    conflicts_df = quality.find_duplicate_events(skewed_df.drop("id"))
    assert [row[2:] for row in conflicts_df.collect()] == [(40_000, 2, "vin")]
    conflicts_df.explain()
    assert "skew=true" in capsys.readouterr().out
