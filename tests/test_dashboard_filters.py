"""Saved dashboard selections applied to plays built here."""

import datetime as dt

from playstats.operators import dashboard

PLAY_COLUMNS = ("event_id long, user_id long, track_id string, track_name string, artists string, "
                "album_name string, track_genre string, stream_timestamp timestamp_ntz, device_type string, "
                "subscription_type string, stream_duration_seconds long, skip_flag boolean, "
                "completed_flag boolean, explicit boolean")
SELECTION_COLUMNS = ("selection_id long, tiers array<string>, devices array<string>, genres array<string>, "
                     "start_date date, end_date date, requested_at timestamp_ntz")


def play(eid, tier, device, genre, when):
    return (eid, 1, "t", "n", "a", "al", genre, dt.datetime.fromisoformat(when), device, tier, 100, False,
            True, False)


def test_filter_semantics(spark):
    plays = spark.createDataFrame([
        play(1, "Free", "Mobile", "rock", "2025-03-01 10:00:00"),
        play(2, "Premium", "Mobile", None, "2025-03-02 23:59:59"),
        play(3, "premium", "Mobile", "rock", "2025-03-02 12:00:00"),
        play(4, "Free", None, "jazz", "2025-03-03 12:00:00"),
    ], PLAY_COLUMNS)
    d = dt.date
    now = dt.datetime(2026, 1, 1)
    selections = spark.createDataFrame([
        (1, [], ["Mobile"], [], None, None, now),                                  # empty tiers: nothing
        (2, ["Free", "Premium"], ["Mobile"], [], d(2025, 3, 2), d(2025, 3, 2), now),  # whole end day
        (3, ["Free", "Premium"], ["Mobile"], ["rock"], None, None, now),           # genre list, no dates
        (4, ["Free", "Premium", "Free"], ["Mobile"], [], d(2025, 3, 5), d(2025, 3, 1), now),  # reversed
        (5, ["Free"], ["Mobile", "Mobile"], ["rock", "rock"], d(2025, 3, 1), None, now),  # one date only
    ], SELECTION_COLUMNS)
    got = {(r["selection_id"], r["event_id"]) for r in dashboard.filter_plays(plays, selections).collect()}
    assert got == {(2, 2), (3, 1), (5, 1)}


def test_salted_join_equals_broadcast_join(spark, data_root):
    import os

    from playstats.plans.dashboard import SelectionData
    s = SelectionData(spark, os.path.join(data_root, "odd"))
    broadcast = dashboard.filter_plays(s.valid, s.data.selections)
    salted = dashboard.filter_plays(s.valid, s.data.selections, salts=8, max_broadcast_rows=0)
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan
    a = sorted((tuple(r) for r in broadcast.collect()), key=repr)
    b = sorted((tuple(r) for r in salted.collect()), key=repr)
    assert a == b
