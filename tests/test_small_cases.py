"""Hand-checked results on a six-row catalog and five plays built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators import dashboard, exploration, marts, selection_metrics, staging, star

CATALOG = [
    (0, "t1", "Ann", "A1", "Alpha", 50, 200000, False, 0.5, 0.5, -5.0, 120.0, "rock"),
    (1, "t1", "Ann", "A1", "Alpha", 50, 200000, False, 0.5, 0.5, -5.0, 120.0, "pop"),
    (2, "t2", "Ann;Bo", "A2", "Beta", 40, 180000, True, 0.5, 0.5, -5.0, 120.0, "jazz"),
    (3, "t2", "Ann;Bo", "A2", "Beta", 40, 180000, True, 0.5, 0.5, -5.0, 120.0, "jazz"),
    (4, "t3", None, "A3", "Gamma", 30, 150000, False, 0.5, 0.5, -5.0, 120.0, "folk"),
    (5, "t4", "Cy", "A4", "Delta", 20, 210000, False, 0.5, 0.5, -5.0, 120.0, "folk"),
]


def ts(s):
    return dt.datetime.fromisoformat(s)


EVENTS = [
    (1, 1, "t1", ts("2025-01-04 23:59:00"), 100, "Mobile", "Free", False, False, True),
    (2, 1, "t1", ts("2025-01-05 00:01:00"), 200, "Desktop", "Free", True, False, True),
    (3, 1, "t2", ts("2025-01-06 10:00:00"), 30, "Mobile", "Premium", False, True, False),
    (4, 2, "t2", ts("2025-02-01 08:00:00"), 300, "Tablet", "Premium", True, False, False),
    (5, 2, "t3", ts("2025-12-29 09:00:00"), 50, "Desktop", "Free", False, True, False),
]


@pytest.fixture(scope="module")
def small(spark):
    catalog = spark.createDataFrame(CATALOG, schemas.RAW_CATALOG)
    events = spark.createDataFrame(EVENTS, schemas.EVENTS)
    clean = staging.clean_catalog(catalog)
    tracks = staging.dedupe_catalog(staging.stage_catalog(clean))
    plays = staging.enrich_plays(staging.stage_events(events), tracks)
    fact = star.fact_streams(plays)
    return {"clean": clean, "tracks": tracks, "plays": plays, "fact": fact}


def test_cleaning_drops_rows_missing_required_values(small):
    assert small["clean"].count() == 5
    assert "row_index" not in small["clean"].columns


def test_enrichment_keeps_every_play_and_the_first_genre(small):
    rows = {r["event_id"]: r for r in small["plays"].collect()}
    assert len(rows) == 5
    assert rows[1]["track_genre"] == "pop"
    assert rows[5]["track_name"] is None and rows[5]["artists"] is None


def test_dimensions(small):
    users = {r["user_id"]: r["subscription_type"] for r in star.dim_users(small["fact"]).collect()}
    assert users == {1: "Premium", 2: "Free"}
    tracks = {r["track_id"]: r for r in star.dim_tracks(small["plays"]).collect()}
    assert set(tracks) == {"t1", "t2", "t3"}
    assert tracks["t3"]["track_name"] is None
    dates = {r["full_date"]: r for r in star.dim_dates(small["fact"]).collect()}
    assert len(dates) == 5
    weekends = {d for d, r in dates.items() if r["is_weekend"]}
    assert weekends == {dt.date(2025, 1, 4), dt.date(2025, 1, 5), dt.date(2025, 2, 1)}
    dec29 = dates[dt.date(2025, 12, 29)]
    assert (dec29["year"], dec29["week_of_year"], dec29["date_key"]) == (2025, 1, 20251229)
    assert (dec29["month_name"], dec29["day_name"]) == ("Dec", "Mon")


def test_kpis_are_unrounded(small):
    row = marts.streaming_kpis(small["plays"]).first()
    assert tuple(row) == (5, 2, 136.0, 0.4, 0.4, 0.4, 0.6)


def test_artist_mart(small):
    rows = {r["artist_name"]: tuple(r) for r in
            marts.artist_performance(small["fact"], star.dim_tracks(small["plays"])).collect()}
    assert rows["Ann"] == ("Ann", 2, 1, 1, 150.0, 1.0, 0.0, 1)
    assert rows["Ann;Bo"] == ("Ann;Bo", 2, 2, 1, 165.0, 0.0, 0.5, 1)
    assert rows[None] == (None, 1, 1, 1, 50.0, 0.0, 1.0, 2)


def test_tier_mart(small):
    rows = {r["subscription_type"]: tuple(r) for r in marts.subscription_performance(small["fact"]).collect()}
    assert rows["Free"] == ("Free", 3, 2, 2, 116.67, 0.6667, 0.3333, 0.6)
    assert rows["Premium"] == ("Premium", 2, 2, 1, 165.0, 0.0, 0.5, 0.4)


def test_user_mart_day_gap_and_favourite_device(small):
    rows = {(r["user_id"], r["subscription_type"]): r for r in marts.user_engagement(small["fact"]).collect()}
    assert len(rows) == 4
    assert rows[(1, "Free")]["active_days"] == 1
    assert all(r["active_days"] == 0 for k, r in rows.items() if k != (1, "Free"))
    assert rows[(1, "Free")]["favorite_device"] == "Mobile"
    assert rows[(2, "Free")]["favorite_device"] == "Desktop"


def test_flags_null_counts_as_false_in_marts_but_is_skipped_in_dashboard(spark):
    # Made-up plays for the test: one completed, one with an unknown flag.
    rows = [(1, 1, "t", ts("2025-03-01 10:00:00"), 10, "Mobile", "Free", False, False, True),
            (2, 1, "t", ts("2025-03-01 11:00:00"), 10, "Mobile", "Free", False, False, None)]
    fact = star.fact_streams(spark.createDataFrame(rows, schemas.EVENTS))
    assert marts.subscription_performance(fact).first()["completion_rate"] == 0.5
    events = fact.withColumn("selection_id", F.lit(1))
    assert selection_metrics.rates(selection_metrics.event_sums(events)).first()["completion_rate"] == 1.0


def test_engagement_segments_bounds(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([100, 101, 200, 201, 400, 401, 100001])],
                                   "user_id long, plays long")
    got = [tuple(r) for r in exploration.engagement_segments(counts).orderBy("position").collect()]
    assert got == [("Light", 1, 1), ("Moderate", 2, 2), ("Heavy", 3, 2), ("Power", 4, 1)]
