"""Versions of a play are told apart without its track's attributes, which are looked up afterwards."""

import datetime as dt

import pytest

from playstats import schemas
from playstats.operators import dashboard, staging

TIME = dt.datetime(2025, 5, 1, 10)


def _event(event_id, track, seconds=100, hour=10):
    return (event_id, 1, track, TIME.replace(hour=hour), seconds, "Mobile", "Free", False, False, True)


@pytest.fixture(scope="module")
def rows(spark):
    events = spark.createDataFrame([
        _event(1, "a"), _event(1, "a"), _event(1, "b"), _event(1, "c", hour=9), _event(2, "b", 5), _event(2, "b", 7),
        _event(3, None), _event(3, "gone"), _event(3, "gone", hour=11)], schemas.EVENTS).drop("shuffle_flag")
    # The names sort against the ids.
    tracks = spark.createDataFrame([("a", "z", "z", "z", "pop", True), ("b", "y", "y", "y", "rock", False), ("c", "x", "x", "x", "pop", None)],
                                   "track_id string, track_name string, artists string, album_name string, track_genre string, explicit boolean")
    return events, tracks


def _found(plays):
    return sorted(map(repr, plays.select(*schemas.ENRICHED_COLUMNS).collect()))


def test_one_row_per_event(rows):
    events, tracks = rows
    found = _found(staging.enrich_plays(dashboard.dedupe_events(events), tracks))
    assert len(found) == 3 and found == _found(dashboard.dedupe_events(staging.enrich_plays(events, tracks)))


def test_one_row_per_event_and_genre(rows):
    events, tracks = rows
    with_genre = events.join(tracks.select("track_id", "track_genre"), "track_id", "left")
    found = _found(staging.enrich_plays(dashboard.dedupe_event_genres(with_genre).drop("track_genre"), tracks))
    assert len(found) == 4 and found == _found(dashboard.dedupe_event_genres(staging.enrich_plays(events, tracks)))


def test_each_task_compares_a_bounded_number_of_plays(spark, tmp_path):
    """However many plays a file holds, they are dealt out before tasks collect versions in memory."""
    spark.range(10).selectExpr("id as event_id").coalesce(1).write.parquet(str(tmp_path / "plays"))
    versions = dashboard.distinct_versions(spark.read.parquet(str(tmp_path / "plays")))
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE_PARTITIONS" in plan and versions.count() == 10
