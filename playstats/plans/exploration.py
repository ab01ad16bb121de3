"""Exploration queries over the enriched plays of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playstats.operators import exploration as ex
from playstats.operators import quality
from playstats.plans.context import PlayData
from playstats.session import fresh_dir


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return PlayData(spark, data_dir).plays


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and per-column type and non-null count of the enriched plays."""
    return ex.table_shape(_plays(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and time columns with exact interpolated quartiles."""
    return ex.numeric_profile(_plays(spark, data_dir))


def numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and time columns with approximate quartiles."""
    return ex.numeric_profile(_plays(spark, data_dir), approx=True)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values and top value per text column."""
    return ex.categorical_profile(_plays(spark, data_dir))


def skip_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate per subscription type over all enriched plays."""
    return ex.skip_by_subscription(_plays(spark, data_dir))


def completion_by_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate per subscription type over all enriched plays."""
    return ex.completion_by_subscription(_plays(spark, data_dir))


def skip_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip rate per device type over all enriched plays."""
    return ex.skip_by_device(_plays(spark, data_dir))


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per weekday, Monday to Sunday; a weekday without plays has null."""
    return ex.plays_by_weekday(_plays(spark, data_dir))


def plays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per hour of day that occurs in the data."""
    return ex.plays_by_hour(_plays(spark, data_dir))


def plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched play rows per user, the basis of the activity distribution."""
    return ex.plays_per_user(_plays(spark, data_dir))


def plays_per_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, exact quartiles and range of plays per user."""
    return ex.plays_per_user_summary(ex.plays_per_user(_plays(spark, data_dir)))


def plays_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per user in 30 equal-width bins from the smallest to the largest count."""
    return ex.plays_per_user_histogram(ex.plays_per_user(_plays(spark, data_dir)))


def engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per engagement segment (Light, Moderate, Heavy, Power) by play count."""
    return ex.engagement_segments(ex.plays_per_user(_plays(spark, data_dir)))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played artist strings."""
    return ex.top_artists(_plays(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most active users by play rows."""
    return ex.top_users(ex.plays_per_user(_plays(spark, data_dir)))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the enriched plays, largest first."""
    return quality.null_counts(_plays(spark, data_dir))


def run_exploration_report(plays: DataFrame, root: str) -> dict[str, DataFrame]:
    """Every exploration result over the enriched plays, each stored under ``root``.

    The enriched plays are computed once and written, so the dozen profiles
    read the stored rows instead of repeating the join.
    """
    spark = plays.sparkSession
    base = f"{root}/enriched_plays"
    plays.write.mode("overwrite").parquet(base)
    stored = spark.read.parquet(base)
    counts = ex.plays_per_user(stored)
    parts = {
        "table_shape": ex.table_shape(stored),
        "numeric_profile": ex.numeric_profile(stored),
        "categorical_profile": ex.categorical_profile(stored),
        "null_counts": quality.null_counts(stored),
        "top_genres": ex.top_by_count(
            stored.where("track_genre is not null").groupBy("track_genre").count()
            .withColumnRenamed("count", "plays"), "track_genre", "plays", 10),
        "top_artists": ex.top_artists(stored),
        "skip_by_subscription": ex.skip_by_subscription(stored),
        "completion_by_subscription": ex.completion_by_subscription(stored),
        "skip_by_device": ex.skip_by_device(stored),
        "plays_by_weekday": ex.plays_by_weekday(stored),
        "plays_by_hour": ex.plays_by_hour(stored),
        "plays_per_user_summary": ex.plays_per_user_summary(counts),
        "plays_per_user_histogram": ex.plays_per_user_histogram(counts),
        "engagement_segments": ex.engagement_segments(counts),
        "top_users": ex.top_users(counts),
    }
    out = {}
    for name, df in parts.items():
        path = f"{root}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration notebook; returns an index of its stored sections.

    One row per section: its name and how many rows it holds; the sections
    themselves are stored in a fresh folder of the lake.
    """
    root = fresh_dir(spark, "exploration_report")
    sections = run_exploration_report(_plays(spark, data_dir), root)
    rows = [(name, df.count()) for name, df in sections.items()]
    return spark.createDataFrame(rows, "section string, rows bigint")
