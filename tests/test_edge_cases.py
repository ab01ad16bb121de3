"""Edge cases of the dashboard, checks, dimensions and churn labels on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from playstats import schemas
from playstats.functions import round_half_up
from playstats.operators import dashboard, quality, selection_metrics, staging, star

ENRICHED = ("event_id long, user_id long, track_id string, track_name string, artists string, album_name string, "
            "track_genre string, stream_timestamp timestamp_ntz, device_type string, subscription_type string, "
            "stream_duration_seconds long, skip_flag boolean, completed_flag boolean, explicit boolean")


def row(eid, user=1, genre="rock", tier="Premium", when="2025-04-01 10:00:00", dur=100, done=True,
        device="Mobile", track="t1"):
    return (eid, user, track, "n", "a", "al", genre, dt.datetime.fromisoformat(when), device, tier, dur, False,
            done, False)


def test_no_free_plays_leaves_the_gap_undefined(spark):
    events = spark.createDataFrame([row(1), row(2)], ENRICHED).withColumn("selection_id", F.lit(7))
    got = selection_metrics.premium_vs_free(selection_metrics.event_sums(events)).first()
    assert got["free_avg"] is None and got["difference"] is None and got["direction"] is None


def test_best_genre_falls_back_to_all_genres_when_none_qualifies(spark):
    rows = [row(i, genre="jazz", done=i % 2 == 0) for i in range(10)] + [row(100 + i, genre="rock") for i in range(3)]
    events = spark.createDataFrame(rows, ENRICHED).withColumn("selection_id", F.lit(7))
    genres = selection_metrics.genre_completion(selection_metrics.play_sums(events, selection_metrics.GENRE_KEYS))
    kpis = selection_metrics.rates(selection_metrics.event_sums(events))
    best = selection_metrics.top_qualified_genre(genres, kpis).first()
    assert (best["track_genre"], best["qualified"], best["completion_rate"]) == ("rock", False, 1.0)


def test_correlation_of_a_constant_feature_or_one_user_is_null(spark):
    users = spark.createDataFrame([(1, 5, 10.0, 0.5, 0.5, 3), (2, 6, 12.0, 0.5, 0.4, 4)],
                                  "user_id long, total_streams long, avg_duration double, skip_rate double, "
                                  "completion_rate double, unique_tracks long")
    got = {(r["feature_x"], r["feature_y"]): r["correlation"] for r in dashboard.behavior_correlations(users).collect()}
    assert len(got) == 25
    assert got[("skip_rate", "total_streams")] is None and got[("skip_rate", "skip_rate")] is None
    assert got[("total_streams", "avg_duration")] == 1.0
    one = dashboard.behavior_correlations(users.limit(1)).collect()
    assert all(r["correlation"] is None for r in one)


def test_duplicate_rate_boundary(spark):
    base = [(f"t{i}", "g", "a", "al") for i in range(99)]
    one = spark.createDataFrame(base + [("t0", "g", "a", "al")], "track_id string, track_genre string, "
                                "artists string, album_name string")
    two = spark.createDataFrame(base[:98] + [("t0", "g", "a", "al")] * 2, one.schema)
    assert quality.duplicate_rate_check(one).first()["passed"] is True
    assert quality.duplicate_rate_check(two).first()["passed"] is False


def test_each_model_test_fails_on_its_planted_defect(spark):
    facts = [(1, 1, "t1", dt.datetime(2025, 1, 1), "Mobile", "Free", 10, False, True),
             (1, 2, "t2", dt.datetime(2025, 1, 2), "Mobile", "Trial", 10, False, True),   # repeated id, odd tier
             (3, 3, "t9", None, "Mobile", "Free", 10, False, True)]                        # null time
    fact = star.fact_streams(spark.createDataFrame(
        [(e, u, t, ts, d, s, dur, sk, c) for e, u, t, ts, d, s, dur, sk, c in facts],
        "event_id long, user_id long, track_id string, stream_timestamp timestamp_ntz, device_type string, "
        "subscription_type string, stream_duration_seconds long, skip_flag boolean, completed_flag boolean"))
    users = spark.createDataFrame([(1, "Free"), (2, "Trial")], "user_id long, subscription_type string")
    tracks = spark.createDataFrame([("t1", "n", "a", "al", "g", False), ("t2", "n", "a", "al", "g", False)],
                                   "track_id string, track_name string, artists string, album_name string, "
                                   "track_genre string, explicit boolean")
    got = {(r["model"], r["test"], r["column"]): r["failures"]
           for r in quality.star_schema_tests(users, tracks, fact).collect()}
    assert len(got) == 24
    assert got[("fct_streams", "unique", "event_id")] == 1
    assert got[("fct_streams", "accepted_values", "subscription_type")] == 1
    assert got[("dim_users", "accepted_values", "subscription_type")] == 1
    assert got[("fct_streams", "not_null", "stream_timestamp")] == 1
    assert got[("fct_streams", "relationships", "user_id")] == 1
    assert got[("fct_streams", "relationships", "track_id")] == 1
    empty = spark.createDataFrame([], "track_id string, track_name string, artists string")
    assert quality.row_count_check(empty).first()["passed"] is False
    missing = quality.columns_exist_check(empty.drop("artists"), quality.CATALOG_REQUIRED_COLUMNS).collect()
    assert {r["column_name"]: r["passed"] for r in missing}["artists"] is False


def test_null_genre_loses_to_any_genre(spark):
    raw = spark.createDataFrame([(0, "t1", "a", "al", "n", 1, 1, False, 0.1, 0.1, -1.0, 1.0, None),
                                 (1, "t1", "a", "al", "n", 1, 1, False, 0.1, 0.1, -1.0, 1.0, "rock")],
                                schemas.RAW_CATALOG)
    tracks = staging.dedupe_catalog(staging.stage_catalog(staging.clean_catalog(raw)))
    assert tracks.first()["track_genre"] == "rock"


def test_most_played_version_wins(spark):
    versions = spark.createDataFrame([("t1", "b", 2), ("t1", "a", 1)], "track_id string, track_name string, _plays long")
    assert star.modal_track_version(versions, ["track_name"]).first()["track_name"] == "b"


def test_half_up_rounding(spark):
    assert spark.range(1).select(round_half_up(F.lit(23) / F.lit(40), 2)).first()[0] == 0.58
