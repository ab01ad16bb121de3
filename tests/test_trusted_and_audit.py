"""Unsound plays are set aside with their reasons, and deliveries are compared with earlier ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators import quality
from playstats.operators.delivery_audit import audit_deliveries
from playstats.plans.refresh import published_tables

TRACKS = [("t1", "One", "Ann", "A", "pop", False), ("t2", "Two", "Bob", "B", "rock", None)]
TRACK_SCHEMA = "track_id string, track_name string, artists string, album_name string, track_genre string, explicit boolean"


def plays(spark, rows):
    """Made-up plays: event id, user, track, hour of the day, device, tier."""
    full = [(event, user, track, hour and dt.datetime(2025, 5, 1, hour), 60, device, tier, False, False, True)
            for event, user, track, hour, device, tier in rows]
    return spark.createDataFrame(full, schemas.EVENTS)


PLAYS = [
    (1, 1, "t1", 9, "mobile", "Free"),  # earlier than the sound play, but unsound
    (1, 1, "t1", 10, "Mobile", "Free"),
    (1, 1, "t1", 10, "Mobile", "Free"),
    (1, 1, "t1", 10, "Mobile", "Free"),
    (1, 1, "t1", 11, "Desktop", "Free"),
    (2, 1, "t2", 10, "Mobile", "Free"),
    (3, 2, "t9", None, "Mobile", "Trial"),
    (3, 2, "t9", None, "Mobile", "Trial"),
    (4, 2, "t1", 12, "Tablet", "Premium"),
]


def test_deliveries_are_compared_with_all_earlier_ones(spark):
    first = [(1, 1, "t1", 9, "Mobile", "Free"), (2, 1, "t1", 10, None, "Free"), (2, 1, "t1", 10, None, "Free")]
    second = [(2, 1, "t1", 10, None, "Free"), (1, 1, "t1", 9, "Desktop", "Free"), (3, 1, "t1", 10, "Mobile", "Free"),
              (4, 1, "t1", None, "Mobile", "Free"), (5, 1, "t1", 11, "Mobile", "Free"), (5, 1, "t1", 8, "Mobile", "Free")]
    third = [(1, 1, "t1", 9, "Mobile", "Free"), (1, 1, "t1", 9, "Desktop", "Free")]
    batches = [plays(spark, rows).withColumn("batch_id", F.lit(batch).cast("bigint")) for batch, rows in ((0, first), (1, second), (5, third))]
    got = [tuple(r) for r in audit_deliveries(batches[2].union(batches[0]).union(batches[1])).orderBy("batch_id").collect()]
    # batch, rows, new, corrected, re-sent, late, incomplete
    assert got == [(0, 3, 2, 0, 0, 0, 2), (1, 6, 3, 1, 1, 2, 2), (5, 2, 0, 0, 1, 0, 0)]
