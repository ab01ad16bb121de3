"""Dashboard metrics per saved selection, from sums over the plays that it admits.

Sums carry ``selection_id``, tier, device and month; genre sums carry
``selection_id`` and genre. Either may have several rows for the same values. Each play event counts once in a selection, and
once per genre in its genre sums. Distinct listeners cannot be added up, so they come from ``user_sets``: a user, a
month and the selections that admitted one of the user's plays in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions import month_start, safe_ratio
from playstats.operators.marts import share_of_total

SUM_KEYS = ["selection_id", "subscription_type", "device_type", "month"]
GENRE_KEYS = ["selection_id", "track_genre"]
MEASURES = ["_streams", "_dur", "_dur_n", "_done", "_done_n", "_skips", "_skips_n"]


def play_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Plays, and the sum and number of non-null durations and flags, for each combination of ``keys``."""
    columns = {"_dur": "stream_duration_seconds", "_done": "completed_flag", "_skips": "skip_flag"}
    values = [F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0)).alias(name) for name, column in columns.items()]
    counts = [F.count(column).alias(f"{name}_n") for name, column in columns.items()]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_streams"), *values, *counts)


def event_sums(events: DataFrame) -> DataFrame:
    """Sums of rows that hold one selection's events each once."""
    return play_sums(events.withColumn("month", month_start("stream_timestamp")), SUM_KEYS)


def event_users(events: DataFrame) -> DataFrame:
    """The user sets of such rows."""
    return events.select("user_id", month_start("stream_timestamp").alias("month"), F.array("selection_id").alias("selections"))


def _mean(name: str, condition: Column | None = None) -> Column:
    value, count = (F.col(c) if condition is None else F.when(condition, F.col(c)) for c in (name, f"{name}_n"))
    return F.try_divide(F.sum(value).cast("double"), F.sum(count))


def unique_users(user_sets: DataFrame, by_month: bool = False) -> DataFrame:
    """Distinct listeners per selection, and per month if asked.

    A user's selections are merged before they are counted, so what is
    shuffled does not grow with the number of selections.
    """
    month = ["month"] if by_month else []
    merged = (user_sets.filter("user_id is not null").groupBy("user_id", *month)
              .agg(F.array_distinct(F.flatten(F.collect_set("selections"))).alias("selections")))
    return (merged.select(F.explode("selections").alias("selection_id"), *month)
            .groupBy("selection_id", *month).agg(F.count(F.lit(1)).alias("unique_users")))


def rates(sums: DataFrame, *more: Column) -> DataFrame:
    """Plays, mean duration, completion and skip rate per selection; means leave nulls out."""
    return sums.groupBy("selection_id").agg(
        F.sum("_streams").alias("total_streams"), _mean("_dur").alias("avg_stream_duration"),
        _mean("_done").alias("completion_rate"), _mean("_skips").alias("skip_rate"), *more)


def filtered_kpis(sums: DataFrame, user_sets: DataFrame) -> DataFrame:
    """Headline numbers per selection: distinct plays and users, mean duration, completion and skip rate."""
    return _with_users(rates(sums), user_sets).select(
        "selection_id", "total_streams", "unique_users", "avg_stream_duration", "completion_rate", "skip_rate")


def _with_users(metrics: DataFrame, user_sets: DataFrame) -> DataFrame:
    return metrics.join(unique_users(user_sets), "selection_id", "left").fillna(0, ["unique_users"])


def top_device_share(sums: DataFrame) -> DataFrame:
    """The most used non-null device per selection and its share of all its plays, null device included."""
    counts = sums.groupBy("selection_id", "device_type").agg(F.sum("_streams").alias("device_streams"))
    counts = counts.withColumn("_all", F.sum("device_streams").over(Window.partitionBy("selection_id")))
    order = Window.partitionBy("selection_id").orderBy(F.desc("device_streams"), "device_type")
    top = counts.where("device_type is not null").withColumn("_rn", F.row_number().over(order)).where("_rn = 1")
    return top.select("selection_id", F.col("device_type").alias("top_device"), "device_streams",
                      safe_ratio(F.col("device_streams"), F.col("_all")).alias("share"))


def _tier_means() -> list[Column]:
    return [_mean("_dur", F.col("subscription_type") == tier).alias(name)
            for tier, name in (("Premium", "premium_avg"), ("Free", "free_avg"))]


def _with_tier_gap(means: DataFrame) -> DataFrame:
    difference = F.when(F.col("free_avg") != 0, (F.col("premium_avg") - F.col("free_avg")) / F.col("free_avg"))
    direction = (F.when(F.col("difference") >= 0, F.lit("longer")).when(F.col("difference") < 0, F.lit("shorter")))
    return means.withColumn("difference", difference).withColumn("direction", direction)


def premium_vs_free(sums: DataFrame) -> DataFrame:
    """How much longer Premium plays last than Free plays, relative to Free."""
    return _with_tier_gap(sums.groupBy("selection_id").agg(*_tier_means()))


def genre_completion(genre_sums: DataFrame) -> DataFrame:
    """Completion rate and distinct plays per selection and non-null genre."""
    return (genre_sums.where("track_genre is not null").groupBy(*GENRE_KEYS)
            .agg(_mean("_done").alias("completion_rate"), F.sum("_streams").alias("streams")))


def top_qualified_genre(genres: DataFrame, kpis: DataFrame, min_streams: int = 100, min_share: float = 0.001) -> DataFrame:
    """Best completion rate among genres with enough plays, per selection.

    Enough means at least max(min_streams, floor(min_share x distinct plays));
    when no genre qualifies, all genres compete. Ties go to the first genre.
    """
    minimum = F.greatest(F.lit(min_streams).cast("long"), F.floor(F.col("total_streams") * F.lit(min_share)).cast("long"))
    rated = genres.join(kpis.select("selection_id", "total_streams"), "selection_id").withColumn(
        "qualified", F.col("streams") >= minimum)
    # If any genre qualifies, the best of those comes first.
    order = Window.partitionBy("selection_id").orderBy(
        F.desc("qualified"), F.desc_nulls_last("completion_rate"), "track_genre")
    return (rated.withColumn("_rn", F.row_number().over(order)).where("_rn = 1")
            .select("selection_id", "track_genre", "completion_rate", "streams", "qualified"))


def dashboard_headlines(sums: DataFrame, genre_sums: DataFrame, user_sets: DataFrame) -> DataFrame:
    """All headline figures of a selection in one row (selections with rows only)."""
    kpis = _with_users(_with_tier_gap(rates(sums, *_tier_means())), user_sets)
    best = top_qualified_genre(genre_completion(genre_sums), rates(sums))
    return (kpis.join(top_device_share(sums).drop("device_streams"), "selection_id", "left")
            .join(best.select("selection_id", F.col("track_genre").alias("best_genre"),
                              F.col("completion_rate").alias("best_genre_completion")), "selection_id", "left")
            .select("selection_id", "total_streams", "unique_users", "avg_stream_duration", "completion_rate", "skip_rate",
                    "top_device", "share", "difference", "direction", "best_genre", "best_genre_completion"))


def monthly_trend(sums: DataFrame, user_sets: DataFrame) -> DataFrame:
    """Distinct plays and listeners per selection and calendar month."""
    streams = sums.groupBy("selection_id", "month").agg(F.sum("_streams").alias("streams"))
    return (streams.join(unique_users(user_sets, by_month=True), ["selection_id", "month"], "left")
            .fillna(0, ["unique_users"]))


def mix(sums: DataFrame, column: str) -> DataFrame:
    """Plays per non-null value of ``column`` and each value's share, per selection."""
    counts = (sums.where(F.col(column).isNotNull()).groupBy("selection_id", column)
              .agg(F.sum("_streams").alias("streams")))
    return share_of_total(counts, "streams", "share", within=["selection_id"])


def duration_by_device(sums: DataFrame) -> DataFrame:
    """Mean play duration and distinct plays per selection and non-null device."""
    return (sums.where("device_type is not null").groupBy("selection_id", "device_type")
            .agg(_mean("_dur").alias("avg_duration"), F.sum("_streams").alias("streams")))


def rate_comparison(sums: DataFrame) -> DataFrame:
    """Completion and skip rate of each selection as two labelled rows."""
    return rates(sums).select("selection_id", F.explode(F.array(
        F.struct(F.lit("Completion Rate").alias("metric"), F.col("completion_rate").alias("rate")),
        F.struct(F.lit("Skip Rate").alias("metric"), F.col("skip_rate").alias("rate")))).alias("m")
    ).select("selection_id", "m.metric", "m.rate")


def top_genres(genre_sums: DataFrame, k: int = 15) -> DataFrame:
    """The k most played non-null genres per selection, with their place."""
    order = Window.partitionBy("selection_id").orderBy(F.desc("streams"), "track_genre")
    return (genre_completion(genre_sums).withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select("selection_id", "track_genre", "streams", "position"))


def high_volume_genres(genre_sums: DataFrame, k: int = 15) -> DataFrame:
    """Completion rates of the k genres with most plays, placed from lowest to highest rate."""
    most = Window.partitionBy("selection_id").orderBy(F.desc("streams"), F.desc_nulls_last("completion_rate"), "track_genre")
    kept = genre_completion(genre_sums).withColumn("_rn", F.row_number().over(most)).where(F.col("_rn") <= k)
    order = Window.partitionBy("selection_id").orderBy(F.asc_nulls_first("completion_rate"), "track_genre")
    return (kept.withColumn("position", F.row_number().over(order))
            .select("selection_id", "track_genre", "completion_rate", "streams", "position"))
