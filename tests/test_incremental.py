"""Incremental selection, upsert and the type-2 tier history on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators import star
from playstats.plans.refresh import HistoryStore


def ts(s):
    return dt.datetime.fromisoformat(s)


def fact_of(spark, rows):
    return star.fact_streams(spark.createDataFrame(rows, schemas.EVENTS))


def ev(eid, when, user=1, dur=100, tier="Free"):
    return (eid, user, "t", ts(when) if when else None, dur, "Mobile", tier, False, False, True)


def test_history_closes_on_change_and_keeps_vanished_users_open(spark, tmp_path):
    history = HistoryStore(spark, str(tmp_path / "history"))
    dims = ["Free", "Free", "Premium", None]
    for run, tier in enumerate(dims):
        rows = [] if tier is None else [(1, tier)]
        dim = spark.createDataFrame(rows, "user_id long, subscription_type string")
        history.snapshot(run, dt.datetime(2026, 1, 1 + run), dim)
    got = sorted((r["subscription_type"], r["valid_from"], r["valid_to"]) for r in history.current().collect())
    assert got == [("Free", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3)),
                   ("Premium", dt.datetime(2026, 1, 3), None)]
    assert history.current().where(F.col("valid_to").isNull()).count() == 1
