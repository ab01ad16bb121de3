"""Selections are joined to summed plays, with the same result as filtering every play."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playstats.operators import dashboard, selection_metrics
from playstats.plans.dashboard import SelectionData


def by_rows(filtered):
    """The headline numbers from each selection's own plays."""
    events = dashboard.dedupe_events(filtered, ["selection_id"])
    return {r.selection_id: (r.n, r.users, r.seconds) for r in events.groupBy("selection_id").agg(
        F.count("*").alias("n"), F.count_distinct("user_id").alias("users"), F.sum("stream_duration_seconds").alias("seconds")).collect()}


def by_sums(totals):
    users = selection_metrics.unique_users(totals.user_sets)
    sums = totals.sums.groupBy("selection_id").agg(F.sum("_streams").alias("n"), F.sum("_dur").alias("seconds"))
    return {r.selection_id: (r.n, r.unique_users, r.seconds) for r in sums.join(users, "selection_id").collect()}


@pytest.mark.parametrize("most_starts", [100, 0])
def test_sums_equal_filtering_every_play(spark, data_root, monkeypatch, most_starts):
    """With plays summed over periods or, past the bound of starts, over days."""
    monkeypatch.setattr(dashboard, "MAX_PERIOD_STARTS", most_starts)
    data = SelectionData(spark, os.path.join(data_root, "odd"))
    expected = by_rows(data.filtered)
    assert len(expected) > 3
    assert by_sums(data.totals) == expected


def test_each_selection_counts_the_first_version_it_admits(spark):
    """A made-up event delivered three times with another device, tier and date."""
    play = lambda event, device, tier, day, seconds: (
        event, 1, "t", "n", "a", "al", None, dt.datetime(2025, 3, day), device, tier, seconds, False, True, False)
    plays = spark.createDataFrame(
        [play(1, "Mobile", "Free", 1, 10), play(1, "Desktop", "Free", 2, 20), play(1, "Desktop", "Premium", 3, 40),
         play(2, "Desktop", "Free", 31, 80), play(2, "Desktop", "Free", 31, 80)],
        "event_id long, user_id long, track_id string, track_name string, artists string, album_name string, "
        "track_genre string, stream_timestamp timestamp_ntz, device_type string, subscription_type string, "
        "stream_duration_seconds long, skip_flag boolean, completed_flag boolean, explicit boolean")
    both, day = ["Free", "Premium"], lambda d: dt.date(2025, 3, d)
    selections = spark.createDataFrame(
        [(1, both, ["Mobile", "Desktop"], [], None, None), (2, both, ["Desktop"], [], None, None),
         (3, ["Premium"], ["Desktop"], [], None, None), (4, both, ["Desktop"], [], day(3), day(31)), (5, both, ["Desktop"], ["x"], None, None)],
        "selection_id long, tiers array<string>, devices array<string>, genres array<string>, start_date date, end_date date")
    found = by_sums(dashboard.selection_sums(plays, selections))
    assert found == {1: (2, 1, 90), 2: (2, 1, 100), 3: (1, 1, 40), 4: (2, 1, 120)}
