"""Weekly listeners, ad-hoc filters, churn scores and the report per class."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from playstats.operators import dashboard, marts, star
from playstats.plans.context import PlayData


@pytest.fixture(scope="module")
def data(spark, data_root):
    return PlayData(spark, os.path.join(data_root, "sf0.001"))


def test_weeks_stay_whole_across_the_year_end(spark):
    rows = [(1, dt.date(2025, 12, 29)), (1, dt.date(2026, 1, 4)), (2, dt.date(2026, 1, 1)), (2, dt.date(2026, 1, 5)), (3, None)]
    weeks = marts.weekly_active_users(spark.createDataFrame(rows, "user_id bigint, stream_date date"))
    assert {tuple(r) for r in weeks.collect()} == {(dt.date(2025, 12, 29), 2), (dt.date(2026, 1, 5), 1)}


def test_one_choice_filters_like_a_saved_selection(spark, data):
    start, end = data.plays.agg(F.to_date(F.min("stream_timestamp")), F.to_date(F.max("stream_timestamp"))).first()
    middle = start + (end - start) / 2
    for genres, first, last in ([], None, None), (["pop", "rock"], start, middle), ([], middle, middle):
        chosen = (["Premium", "Free"], ["Mobile", "mobile", "Desktop"], genres, first, last)
        saved = spark.createDataFrame([(1, *chosen)], "selection_id int, tiers array<string>, devices array<string>, "
                                      "genres array<string>, start_date date, end_date date")
        expected = dashboard.filter_plays(data.plays, saved).drop("selection_id")
        found = dashboard.plays_matching(data.plays, *chosen).select(*expected.columns)
        assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_track_dimension_equals_the_most_played_version(data):
    expected = star.dim_tracks(data.plays)
    assert data.dim_tracks.exceptAll(expected).count() == expected.exceptAll(data.dim_tracks).count() == 0
