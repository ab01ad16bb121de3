"""Star schema: the play fact table and the user, track and date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats import schemas
from playstats.functions import asc_last, date_key, is_weekend

LOWEST_TIME = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def fact_streams(plays: DataFrame) -> DataFrame:
    """The play fact: nine event columns plus the play date, one row per play.

    Takes enriched plays or staged events; both carry the same event
    columns, and feeding staged events keeps the unused catalog join out of
    the plan.
    """
    return plays.select(
        "event_id", "user_id", "track_id", "stream_timestamp",
        F.to_date("stream_timestamp").alias("stream_date"),
        "device_type", "subscription_type", "stream_duration_seconds", "skip_flag",
        "completed_flag")


def latest_play_key() -> object:
    """Sort key of 'latest play': a null time counts as latest, then time, then event id."""
    return F.struct(
        F.col("stream_timestamp").isNull().alias("no_time"),
        F.coalesce(F.col("stream_timestamp"), F.expr(LOWEST_TIME)).alias("ts"),
        F.col("event_id").alias("event_id"),
        F.col("subscription_type").isNotNull().alias("has_tier"),
        F.coalesce(F.col("subscription_type"), F.lit("")).alias("tier"))


def latest_per_user(plays: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` at each user's latest play.

    A grouped ``max_by`` rather than a window: it aggregates map-side first,
    so a shared account holding a large share of all plays costs one row per
    task before the shuffle instead of one oversized sort partition.
    """
    key = latest_play_key()
    return plays.groupBy("user_id").agg(*[F.max_by(c, key).alias(c) for c in columns])


def dim_users(plays: DataFrame) -> DataFrame:
    """Each user's tier at their latest play, as stored (odd spellings and nulls too)."""
    return latest_per_user(plays, ["subscription_type"])


def latest_plays(plays: DataFrame) -> DataFrame:
    """The sort key of each user's latest play, which holds the tier that ``dim_users`` gives."""
    return plays.groupBy("user_id").agg(F.max(latest_play_key()).alias("latest"))


def users_of_latest(latest: DataFrame) -> DataFrame:
    """The user dimension from the rows of ``latest_plays``."""
    return latest.select("user_id", F.when(F.col("latest.has_tier"), F.col("latest.tier")).alias("subscription_type"))


def dim_tracks(plays: DataFrame) -> DataFrame:
    """The most played attribute version of each played track.

    Versions are counted first (one row per track and version), so the
    ranking window only sees a handful of rows per track; ties go to the
    version first in ascending attribute order, nulls last.
    """
    attrs = schemas.TRACK_ATTRIBUTES
    versions = plays.groupBy("track_id", *attrs).agg(F.count(F.lit(1)).alias("_plays"))
    return modal_track_version(versions, attrs)


def modal_track_version(versions: DataFrame, attrs: list[str], count: str = "_plays") -> DataFrame:
    """The version with the most plays per track; ties to the first version ascending, nulls last."""
    w = Window.partitionBy("track_id").orderBy(F.col(count).desc(), *asc_last(attrs))
    return (versions
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select("track_id", *attrs))


def dim_dates(fact: DataFrame) -> DataFrame:
    """Calendar attributes of every distinct play date (a null date keeps null attributes)."""
    d = F.col("full_date")
    return (fact
            .select(F.col("stream_date").alias("full_date"))
            .distinct()
            .select(
                d,
                date_key(d).alias("date_key"),
                F.year(d).alias("year"),
                F.quarter(d).alias("quarter"),
                F.month(d).alias("month"),
                F.date_format(d, "MMM").alias("month_name"),
                F.weekofyear(d).alias("week_of_year"),
                F.dayofmonth(d).alias("day_of_month"),
                F.date_format(d, "EEE").alias("day_name"),
                is_weekend(d).alias("is_weekend")))
