"""Deliveries write only the dates they touch, and the marts follow without reading the whole fact."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators import marts, star
from playstats.plans import refresh

# Made-up plays: event id, time, user, track, device, tier, seconds, skipped, completed.
FIRST = [
    (1, "2025-05-01 10:00:00", 1, "t1", "Mobile", "Free", 100, False, True),
    (2, "2025-05-01 11:00:00", 1, "t2", "Mobile", "Free", None, True, None),
    (3, "2025-05-02 10:00:00", 2, "t1", "Desktop", "Premium", 50, False, True),
    (4, "2025-05-03 10:00:00", 2, "t1", None, None, 70, None, True),
    (5, None, 3, None, "Tablet", "Trial", 10, False, False),
    (5, None, 3, None, "Tablet", "Trial", 10, False, False),
    (6, "2025-05-04 10:00:00", 1, "t9", "Desktop", "Premium", 30, False, False),
]
DELIVERIES = [
    # The only play of a tier moves to another user, date and track, and its old date has none left.
    [(3, "2025-05-05 10:00:00", 4, "t2", "Desktop", "Free", 55, False, True)],
    # The favourite device changes in all of a user's rows; repeats and a late play come along.
    [(7, "2025-05-06 10:00:00", 1, "t1", "Desktop", "Free", 5, True, False),
     (7, "2025-05-06 10:00:00", 1, "t1", "Desktop", "Free", 5, True, False),
     (8, "2025-05-06 11:00:00", 1, "t1", "Desktop", None, 5, True, False),
     (9, "2025-05-01 11:00:00", 1, "t1", "Desktop", "Free", 5, True, False)],
    [(10, "2025-05-01 12:00:00", 8, "t1", "Mobile", "Free", 5, True, False)],
    # A play without a time and its repeat are replaced by one.
    [(5, "2025-05-07 10:00:00", 3, "t2", "Tablet", "Trial", 11, True, True)],
]
TRACKS = [("t1", "One", "Ann", "A", "pop"), ("t2", "Two", "Ann;Bob", "B", "rock"), ("t3", "Three", "Cy", "C", "jazz")]


def plays(spark, rows):
    events = [(event, user, track, when and dt.datetime.fromisoformat(when), seconds, device, tier, False, skipped, completed)
              for event, when, user, track, device, tier, seconds, skipped, completed in rows]
    return star.fact_streams(spark.createDataFrame(events, schemas.EVENTS))


@pytest.fixture(scope="module")
def tracks(spark):
    return spark.createDataFrame(TRACKS, "track_id string, track_name string, artists string, album_name string, track_genre string")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def assert_marts_equal_a_full_build(spark, store, sums, tracks, folder, earlier=None):
    fact = store.read_fact()
    built = {
        "artist_performance": marts.artist_performance(fact, tracks), "genre_performance": marts.genre_performance(fact, tracks),
        "subscription_performance": marts.subscription_performance(fact), "track_popularity": marts.track_popularity(fact, tracks),
        "user_engagement": marts.user_engagement(fact)}
    for name, path in refresh._store_marts(sums, tracks, folder, earlier).items():
        current = spark.read.parquet(path)
        if name == "subscription_performance":
            current = current.select(*built[name].columns)
        assert current.columns == built[name].columns
        assert rows(current) == rows(built[name]), name


def test_readers_see_the_last_whole_publication(spark, tmp_path):
    root = str(tmp_path)
    assert refresh.published_tables(spark, root) == {}
    for batch_id in (1, 2):
        for name in ("users", "tracks"):
            spark.range(batch_id).write.parquet(f"{root}/{batch_id}/{name}")
        refresh.publish_together(spark, root, batch_id, {name: f"{root}/{batch_id}/{name}" for name in ("users", "tracks")})
    assert {name: df.count() for name, df in refresh.published_tables(spark, root).items()} == {"users": 2, "tracks": 2}


def test_a_passing_gate_publishes_dimensions_and_marts_together(spark, data_root, tmp_path, monkeypatch):
    """With checks that pass, two deliveries are published; with a failing one the first stays."""
    data = refresh.PlayData(spark, os.path.join(data_root, "sf0.001"))
    every = refresh.staged_deliveries(data)
    outcomes = iter([[], [], ["models:unique"]])
    monkeypatch.setattr(refresh.quality, "failed_checks", lambda suites: next(outcomes))
    monkeypatch.setattr(refresh, "staged_deliveries", lambda data: every[:2])
    books = refresh.run_daily_refresh(data, str(tmp_path)).collect()
    assert [r.batch_id for r in books] == [1, 2]
    published = refresh.published_tables(spark, str(tmp_path))
    assert set(published) == {"dim_users", "dim_tracks", "dim_dates", "artist_performance", "genre_performance",
                              "subscription_performance", "track_popularity", "user_engagement"}
    assert published["subscription_performance"].agg(F.sum("total_streams")).first()[0] == books[0].fact_rows
