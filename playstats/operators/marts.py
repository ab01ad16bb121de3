"""Business marts over the fact table: KPIs, artists, genres, tiers, tracks, users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions import asc_last, indicator, round_half_up, true_share
from playstats.session import checkpoint_dir


def streaming_kpis(plays: DataFrame) -> DataFrame:
    """One row of headline numbers over every play row, unrounded.

    Flags that are null count as not true; tier shares count only the exact
    values ``Premium`` and ``Free`` in the numerator.
    """
    return plays.agg(
        F.count(F.lit(1)).alias("total_streams"),
        F.count_distinct("user_id").alias("unique_users"),
        F.avg("stream_duration_seconds").alias("avg_stream_duration_seconds"),
        true_share("skip_flag").alias("skip_rate"),
        true_share("completed_flag").alias("completion_rate"),
        F.avg(indicator(F.col("subscription_type") == "Premium")).alias("premium_stream_rate"),
        F.avg(indicator(F.col("subscription_type") == "Free")).alias("free_stream_rate"),
    )


def dense_rank_desc(metrics: DataFrame, value: str, rank_name: str) -> DataFrame:
    """Dense rank of every row by ``value`` descending; equal values share a rank.

    A global window would pull every row into one task. Ranking only the
    distinct values (a count has at most about sqrt(2N) distinct values for N
    plays) and joining the rank back keeps the single-task step tiny.
    """
    ranks = (metrics.select(value).distinct()
             .withColumn(rank_name, F.dense_rank().over(Window.orderBy(F.col(value).desc()))))
    # At most sqrt(2N) rows (distinct play counts of groups whose counts sum
    # to N), so broadcasting them is bounded; a shuffle join would put every
    # group with the same count (a long tail of single plays) in one task.
    return metrics.join(F.broadcast(ranks), on=value, how="left")


def rank_by_plays(metrics: DataFrame, rank_name: str, value: str = "total_streams") -> DataFrame:
    """Dense rank by plays, highest first; equal play counts share a rank, with no gaps.

    The metrics are stored first, in the checkpoint folder: the ranks need them
    a second time, which would otherwise aggregate the plays again.
    """
    checkpoint_dir(metrics.sparkSession)
    return dense_rank_desc(metrics.checkpoint(), value, rank_name)


def share_of_total(counts: DataFrame, count: str, name: str, within: list[str] | None = None,
                   places: int | None = None) -> DataFrame:
    """Each row's count over the total of its group (all rows when ``within`` is empty).

    Used on aggregated rows only (a handful per group), so the window's
    partition stays small.
    """
    total = F.sum(count).over(Window.partitionBy(*(within or [])))
    share = F.col(count).cast("double") / total
    return counts.withColumn(name, round_half_up(share, places) if places is not None else share)


def fact_with_tracks(fact: DataFrame, dim_tracks: DataFrame, attributes: list[str]) -> DataFrame:
    """Left lookup of track attributes for fact rows (unknown tracks keep nulls)."""
    return fact.join(dim_tracks.select("track_id", *attributes), on="track_id", how="left")


def attach_tracks(metrics: DataFrame, dim_tracks: DataFrame,
                  attributes: tuple = ("track_name", "artists", "album_name", "track_genre")) -> DataFrame:
    """Track attributes looked up after aggregating per track (one row per track joins)."""
    return metrics.join(dim_tracks.select("track_id", *attributes), on="track_id", how="left")


def attach_user_attribute(metrics: DataFrame, attribute: DataFrame) -> DataFrame:
    """Joins a per-user attribute onto per-user (or per user and tier) rows."""
    return metrics.join(attribute, on="user_id", how="left")


def play_partials(fact: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the play metrics for each combination of ``keys``.

    A hot track or a shared account no longer sends its raw plays through the track lookup.
    """
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_plays"),
        F.sum("stream_duration_seconds").alias("_dur_sum"),
        F.count("stream_duration_seconds").alias("_dur_n"),
        F.sum(indicator(F.col("completed_flag"))).alias("_done"),
        F.sum(indicator(F.col("skip_flag"))).alias("_skips"))


def metrics_from_partials(avg_name: str) -> dict:
    """The mart metrics, by name, over rows of ``play_partials`` that tell users and tracks apart."""
    plays = F.sum("_plays")
    metrics = {
        "total_streams": plays,
        "unique_listeners": F.count_distinct("user_id"),
        "unique_tracks": F.count_distinct("track_id"),
        avg_name: round_half_up(F.try_divide(F.sum("_dur_sum").cast("double"), F.sum("_dur_n")), 2),
        "completion_rate": round_half_up(F.sum("_done").cast("double") / plays, 4),
        "skip_rate": round_half_up(F.sum("_skips").cast("double") / plays, 4),
    }
    return {name: column.alias(name) for name, column in metrics.items()}


def _grouped(partials: DataFrame, name: str, metrics: dict, listeners: DataFrame | None) -> DataFrame:
    """The metrics of each value of ``name``; listeners are counted, or taken from ``listeners`` where they are known.

    Known numbers are stacked instead of joined, since a null is a value of its own.
    """
    if listeners is not None:
        partials = partials.unionByName(listeners.select(F.col("name").alias(name), "listeners"), allowMissingColumns=True)
        metrics = metrics | {"unique_listeners": F.coalesce(F.sum("listeners"), F.lit(0)).alias("unique_listeners")}
    return partials.groupBy(name).agg(*metrics.values()).where(F.col("total_streams") > 0)


def _attribute_mart(partials: DataFrame, dim_tracks: DataFrame, attribute: str, name: str,
                    avg_name: str, rank_name: str, listeners: DataFrame | None = None) -> DataFrame:
    tracks = dim_tracks.select("track_id", F.col(attribute).alias(name))
    grouped = _grouped(fact_with_tracks(partials, tracks, [name]), name, metrics_from_partials(avg_name), listeners)
    ranked = rank_by_plays(grouped, rank_name)
    return ranked.select(name, "total_streams", "unique_listeners", "unique_tracks", avg_name,
                         "completion_rate", "skip_rate", rank_name)


def artists_from_partials(partials: DataFrame, dim_tracks: DataFrame, listeners: DataFrame | None = None) -> DataFrame:
    """The artist mart from sums per user and track, or per track if the ``listeners`` of each artist are known."""
    return _attribute_mart(partials, dim_tracks, "artists", "artist_name", "avg_stream_duration", "artist_rank", listeners)


def genres_from_partials(partials: DataFrame, dim_tracks: DataFrame, listeners: DataFrame | None = None) -> DataFrame:
    """The genre mart from sums per user and track, or per track if the ``listeners`` of each genre are known."""
    return _attribute_mart(partials, dim_tracks, "track_genre", "genre", "avg_stream_duration_seconds", "genre_rank", listeners)


def tiers_from_partials(partials: DataFrame, listeners: DataFrame | None = None) -> DataFrame:
    """The tier mart from sums per user, tier and track, or per tier and track if the ``listeners`` of each tier are known."""
    grouped = _grouped(partials, "subscription_type", metrics_from_partials("avg_stream_duration_seconds"), listeners)
    return share_of_total(grouped.withColumnRenamed("unique_listeners", "unique_users"), "total_streams", "stream_share", places=4)


def tracks_from_partials(partials: DataFrame, dim_tracks: DataFrame, listeners: DataFrame | None = None) -> DataFrame:
    """The track mart from sums per user and track, or per track if the ``listeners`` of each track are known."""
    metrics = metrics_from_partials("avg_stream_duration_seconds")
    del metrics["unique_tracks"]
    return _ranked_tracks(_grouped(partials, "track_id", metrics, listeners), dim_tracks)


def _listeners(fact: DataFrame, dim_tracks: DataFrame, attribute: str) -> DataFrame:
    """Distinct users per value of a track attribute, from each pair of user and track once."""
    tracks = dim_tracks.select("track_id", F.col(attribute).alias("name"))
    return (fact_with_tracks(fact.select("track_id", "user_id").distinct(), tracks, ["name"])
            .groupBy("name").agg(F.count_distinct("user_id").alias("listeners")))


def artist_performance(fact: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Play metrics, listeners and tracks per artist string, with a dense rank by plays.

    A multi-artist credit is one group; plays without artists (unknown
    tracks) form one group with a null name.
    """
    return artists_from_partials(play_partials(fact, ["track_id"]), dim_tracks, _listeners(fact, dim_tracks, "artists"))


def genre_performance(fact: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Play metrics, listeners and tracks per genre, with a dense rank by plays."""
    return genres_from_partials(play_partials(fact, ["track_id"]), dim_tracks, _listeners(fact, dim_tracks, "track_genre"))


def subscription_performance(fact: DataFrame) -> DataFrame:
    """Play metrics, users and tracks per tier at play time, with each tier's share.

    The share divides by the total over the aggregated tiers (a handful of
    rows), so no window spans the plays.
    """
    plays = F.count(F.lit(1))
    grouped = fact.groupBy("subscription_type").agg(
        plays.alias("total_streams"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("track_id").alias("unique_tracks"),
        round_half_up(F.avg("stream_duration_seconds"), 2).alias("avg_stream_duration_seconds"),
        round_half_up(true_share("completed_flag"), 4).alias("completion_rate"),
        round_half_up(true_share("skip_flag"), 4).alias("skip_rate"))
    return share_of_total(grouped, "total_streams", "stream_share", places=4)


def weekly_active_users(fact: DataFrame) -> DataFrame:
    """Distinct users with a dated play in each week, Monday to Sunday; weeks without plays are absent."""
    week = F.date_trunc("week", "stream_date").cast("date").alias("week_start")
    return (fact.where(F.col("stream_date").isNotNull()).groupBy(week)
            .agg(F.count_distinct("user_id").alias("active_users")))


def track_popularity(fact: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Play metrics and listeners per played track, with attributes and a dense rank.

    Aggregates first and looks attributes up afterwards, so the join sees one
    row per track.
    """
    plays = F.count(F.lit(1))
    metrics = fact.groupBy("track_id").agg(
        plays.alias("total_streams"),
        F.count_distinct("user_id").alias("unique_listeners"),
        round_half_up(F.avg("stream_duration_seconds"), 2).alias("avg_stream_duration_seconds"),
        round_half_up(true_share("completed_flag"), 4).alias("completion_rate"),
        round_half_up(true_share("skip_flag"), 4).alias("skip_rate"))
    return _ranked_tracks(metrics, dim_tracks)


def _ranked_tracks(metrics: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    ranked = attach_tracks(rank_by_plays(metrics, "popularity_rank"), dim_tracks)
    return ranked.select("track_id", "track_name", "artists", "album_name", "track_genre",
                         "total_streams", "unique_listeners", "avg_stream_duration_seconds",
                         "completion_rate", "skip_rate", "popularity_rank")


def favorite_device(fact: DataFrame) -> DataFrame:
    """Each user's most used device across all plays (a null device is a value).

    Counts per (user, device) first, so the ranking window sees a few rows
    per user however many plays a shared account has. Ties go to the first
    device in code-point order, null last.
    """
    return most_played_device(fact.groupBy("user_id", "device_type").agg(F.count(F.lit(1)).alias("plays")))


def most_played_device(counts: DataFrame) -> DataFrame:
    """Each user's device with the most ``plays``."""
    w = Window.partitionBy("user_id").orderBy(F.col("plays").desc(), *asc_last(["device_type"]))
    return (counts.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .select("user_id", F.col("device_type").alias("favorite_device"), "plays"))


def user_engagement(fact: DataFrame) -> DataFrame:
    """Play metrics per user and tier, their first and last dates, day gap and favourite device.

    active_days is last date minus first date (0 for one day), not a count
    of days with plays. The favourite device is per user, across tiers.
    """
    plays = F.count(F.lit(1))
    grouped = fact.groupBy("user_id", "subscription_type").agg(
        plays.alias("total_streams"),
        F.count_distinct("track_id").alias("unique_tracks"),
        round_half_up(F.avg("stream_duration_seconds"), 2).alias("avg_stream_duration_seconds"),
        round_half_up(true_share("completed_flag"), 4).alias("completion_rate"),
        round_half_up(true_share("skip_flag"), 4).alias("skip_rate"),
        F.min("stream_date").alias("first_stream_date"),
        F.max("stream_date").alias("last_stream_date"))
    return with_favorite_device(grouped, favorite_device(fact))


def with_favorite_device(grouped: DataFrame, devices: DataFrame) -> DataFrame:
    """The user mart's columns from its metrics and each user's favourite device."""
    return (attach_user_attribute(grouped, devices.select("user_id", "favorite_device"))
            .select("user_id", "subscription_type", "total_streams", "unique_tracks",
                    "avg_stream_duration_seconds", "completion_rate", "skip_rate",
                    "first_stream_date", "last_stream_date", "favorite_device",
                    F.datediff("last_stream_date", "first_stream_date").cast("long")
                    .alias("active_days")))
