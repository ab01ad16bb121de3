"""Cleaning, staging and enrichment of the catalog and the plays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats import schemas
from playstats.functions import epoch_micros_to_timestamp


def clean_catalog(raw: DataFrame) -> DataFrame:
    """Drop the row index and rows missing a track id, name, artists or album name.

    Everything else is kept as delivered: empty strings, padding, case,
    null genres and repeated rows (two equal rows stay two rows).
    """
    keep = [c for c in raw.columns if c not in schemas.CATALOG_INDEX_COLUMNS]
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in schemas.CATALOG_REQUIRED])
    return raw.where(present).select(*[F.col(f"`{c}`") for c in keep])


def stage_catalog(catalog: DataFrame) -> DataFrame:
    """The seven catalog columns the models use, one row per cleaned row."""
    return catalog.select(*schemas.STAGED_CATALOG_COLUMNS)


def stage_events(events: DataFrame) -> DataFrame:
    """The ten event columns with the play time as a timestamp without zone.

    A time stored as epoch microseconds (the bronze layout) is decoded
    without any time-zone shift; a timestamp passes through.
    """
    ts_type = events.schema["stream_timestamp"].dataType
    if isinstance(ts_type, (T.LongType, T.IntegerType)):
        ts = epoch_micros_to_timestamp("stream_timestamp")
    elif isinstance(ts_type, T.TimestampType):
        ts = F.col("stream_timestamp").cast(T.TimestampNTZType())
    else:
        ts = F.col("stream_timestamp")
    cols = [ts.alias(c) if c == "stream_timestamp" else F.col(c) for c in schemas.EVENT_COLUMNS]
    return events.select(*cols)


def dedupe_catalog(staged: DataFrame) -> DataFrame:
    """One row per track id: the first version by name, artists, album, genre, explicit.

    Ascending with nulls last and strings in code-point order, so a track
    listed under several genres keeps only the alphabetically first one and a
    null genre loses to any genre.
    """
    order = ["track_name", "artists", "album_name", "track_genre", "explicit"]
    rest = [c for c in schemas.TRACK_ATTRIBUTES if c not in order]
    # A grouped minimum tells the planner that track ids are unique, so a query
    # without track columns drops its join to the catalog. Each flag sorts nulls last.
    version = F.struct(*(part for c in [*order, *rest]
                         for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))))
    return (staged.groupBy("track_id").agg(F.min(version).alias("_first"))
            .select("track_id", *(F.col(f"_first.{c}").alias(c) for c in schemas.TRACK_ATTRIBUTES)))


def enrich_plays(events: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every staged play with its track's attributes; unknown tracks keep nulls.

    A left equi-join on track_id against the deduplicated catalog, so the row
    count equals the plays'. The planner broadcasts the catalog when its
    measured size allows; otherwise a sort-merge join whose hot-track
    partitions adaptive execution splits.
    """
    joined = events.join(tracks, on="track_id", how="left")
    return joined.select(*schemas.ENRICHED_COLUMNS)
