"""How users listen over time: sessions, retention and changes of tier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats import schemas
from playstats.functions import month_start


def _after_pause(start: Column, previous: Column, minutes: int) -> Column:
    """Whether a play opens a session: the user's first, or ``minutes`` or more after the one before."""
    return F.coalesce(start - previous >= F.expr(f"INTERVAL '{minutes}' MINUTE"), F.lit(True))


def listening_sessions(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Sessions of each user: plays that start less than ``minutes`` after the user's play before.

    ``events`` holds each timed play once. A busy account may hold a large
    share of all plays, so its plays are first put together within each hour,
    and only the pieces of sessions found there are joined across hours. An
    account that never pauses has one session.
    """
    piece = ["user_id", "_hour"]
    in_hour = Window.partitionBy(*piece).orderBy("stream_timestamp")
    opens = _after_pause(F.col("stream_timestamp"), F.lag("stream_timestamp").over(in_hour), minutes)
    pieces = (events.withColumn("_hour", F.date_trunc("hour", "stream_timestamp"))
              .withColumn("_opens", opens.cast("int")).withColumn("_piece", F.sum("_opens").over(in_hour))
              .groupBy(*piece, "_piece").agg(
                  F.min("stream_timestamp").alias("_start"), F.max("stream_timestamp").alias("_end"),
                  F.count(F.lit(1)).alias("_streams"), F.sum("stream_duration_seconds").alias("_seconds"),
                  F.count_if("skip_flag").alias("_skipped")))
    by_user = Window.partitionBy("user_id").orderBy("_start")
    opens = _after_pause(F.col("_start"), F.lag("_end").over(by_user), minutes)
    return (pieces.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(by_user))
            .groupBy("user_id", "_session").agg(
                F.min("_start").alias("session_start"), F.max("_end").alias("session_end"), F.sum("_streams").alias("streams"),
                F.sum("_seconds").alias("listened_seconds"), F.sum("_skipped").alias("skipped_streams"))
            .drop("_session"))


def retention_cohorts(fact: DataFrame) -> DataFrame:
    """Users by the month of their first play, and how many of them play in each month from then on.

    Every cohort has a row for each month up to that of the latest play, also
    where nobody came back. Plays without a date do not count.
    """
    active = (fact.where("stream_date is not null and user_id is not null")
              .select("user_id", month_start("stream_date").alias("month")).distinct())
    months = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    number = F.months_between("month", "cohort_month").cast("int").alias("month_number")
    counts = (months.select("cohort_month", F.explode("months").alias("month")).select("cohort_month", number)
              .groupBy("cohort_month", "month_number").agg(F.count(F.lit(1)).alias("active_users")))
    # A row per cohort; the latest month is that of the last row of any cohort.
    cohorts = months.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"), F.max(F.array_max("months")).alias("_last"))
    last = cohorts.agg(F.max("_last").alias("_latest"))
    grid = (cohorts.withColumn("_latest", last.scalar())
            .withColumn("month_number", F.explode(F.sequence(F.lit(0), F.months_between("_latest", "cohort_month").cast("int")))))
    active_users = F.coalesce("active_users", F.lit(0))
    return grid.join(counts, ["cohort_month", "month_number"], "left").select(
        "cohort_month", "month_number", "cohort_users", active_users.alias("active_users"),
        (active_users / F.col("cohort_users")).alias("retention_rate"))


def premium_conversion(fact: DataFrame) -> DataFrame:
    """Users who turn from Free to Premium and back, per month.

    A user's tier in a month is that of their latest play in it, and is
    compared with their tier in the last month before in which they played,
    however long ago. Plays without a time or with another tier do not count,
    nor do users in their first month.
    """
    latest = F.struct("stream_timestamp", "event_id", "subscription_type")
    tiers = (fact.where(F.col("stream_timestamp").isNotNull() & F.col("subscription_type").isin(schemas.ACCEPTED_TIERS))
             .groupBy("user_id", month_start("stream_timestamp").alias("month"))
             .agg(F.max(latest)["subscription_type"].alias("tier")))
    earlier = F.lag("tier").over(Window.partitionBy("user_id").orderBy("month"))
    was_free, was_premium = F.col("earlier") == "Free", F.col("earlier") == "Premium"
    counts = tiers.withColumn("earlier", earlier).groupBy("month").agg(
        F.count_if(was_free).alias("free_users"),
        F.count_if(was_free & (F.col("tier") == "Premium")).alias("upgraded_users"),
        F.count_if(was_premium).alias("premium_users"),
        F.count_if(was_premium & (F.col("tier") == "Free")).alias("downgraded_users"))
    rate = F.when(F.col("free_users") > 0, F.col("upgraded_users") / F.col("free_users")).otherwise(0.0)
    return counts.select("month", "free_users", "upgraded_users", rate.alias("conversion_rate"),
                         "premium_users", "downgraded_users")
