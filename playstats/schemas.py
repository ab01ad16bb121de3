"""Declared schemas of the inputs and the column lists of each model."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_CATALOG = T.StructType([
    T.StructField("row_index", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("popularity", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("track_genre", T.StringType()),
])

# The index column a landed catalog file may carry; cleaning drops it.
CATALOG_INDEX_COLUMNS = ("row_index", "Unnamed: 0")

# Cleaning drops rows missing any of these.
CATALOG_REQUIRED = ("track_id", "track_name", "artists", "album_name")

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("stream_timestamp", T.TimestampNTZType()),
    T.StructField("stream_duration_seconds", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("subscription_type", T.StringType()),
    T.StructField("shuffle_flag", T.BooleanType()),
    T.StructField("skip_flag", T.BooleanType()),
    T.StructField("completed_flag", T.BooleanType()),
])

INCREMENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("stream_timestamp", T.LongType()),
    T.StructField("stream_duration_seconds", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("subscription_type", T.StringType()),
    T.StructField("shuffle_flag", T.BooleanType()),
    T.StructField("skip_flag", T.BooleanType()),
    T.StructField("completed_flag", T.BooleanType()),
])

SELECTIONS = T.StructType([
    T.StructField("selection_id", T.LongType()),
    T.StructField("tiers", T.ArrayType(T.StringType())),
    T.StructField("devices", T.ArrayType(T.StringType())),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

STAGED_CATALOG_COLUMNS = ["track_id", "track_name", "artists", "album_name", "track_genre",
                          "duration_ms", "explicit"]

TRACK_ATTRIBUTES = ["track_name", "artists", "album_name", "track_genre", "explicit"]

EVENT_COLUMNS = [f.name for f in EVENTS.fields]

ENRICHED_COLUMNS = ["event_id", "user_id", "track_id", "track_name", "artists", "album_name",
                    "track_genre", "stream_timestamp", "device_type", "subscription_type",
                    "stream_duration_seconds", "skip_flag", "completed_flag", "explicit"]

FACT_COLUMNS = ["event_id", "user_id", "track_id", "stream_timestamp", "stream_date",
                "device_type", "subscription_type", "stream_duration_seconds", "skip_flag",
                "completed_flag"]

# Accepted values of the model tests.
ACCEPTED_TIERS = ["Free", "Premium"]
ACCEPTED_DEVICES = ["Desktop", "Mobile", "Smart Speaker", "Tablet"]
