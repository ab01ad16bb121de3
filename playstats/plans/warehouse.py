"""Star-schema and mart queries over a data folder.

Each function takes a session and the folder holding the input tables and
returns the relation. Models that the warehouse stores as tables (fact,
dimensions, marts) are written, replacing any earlier copy, and returned as
stored.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators import listeners, marts, quality, recommendations, star
from playstats.plans.common import published
from playstats.plans.context import PlayData
from playstats.session import fresh_dir
from playstats.sources import publish_view

log = logging.getLogger(__name__)


def stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged catalog: the seven model columns of every cleaned row."""
    return PlayData(spark, data_dir).catalog_staged


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged plays: ten event columns, play time as a timestamp without zone."""
    return PlayData(spark, data_dir).events_staged


def dedupe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalog row per track id (the alphabetically first version)."""
    return PlayData(spark, data_dir).tracks


def enriched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its track's attributes; unknown tracks keep null attributes."""
    return PlayData(spark, data_dir).plays


def fact_streams_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full build of the play fact, written partitioned by play date."""
    data = PlayData(spark, data_dir)
    return published(spark, data.fact, "fct_streams", partition_by=["stream_date"], spread_by="event_id")


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's tier at their latest play."""
    return published(spark, PlayData(spark, data_dir).dim_users, "dim_users")


def dim_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most played attribute version of each played track."""
    return published(spark, PlayData(spark, data_dir).dim_tracks, "dim_tracks")


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of each distinct play date."""
    return published(spark, PlayData(spark, data_dir).dim_dates, "dim_dates")


def streaming_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of unrounded headline numbers over all enriched plays."""
    return marts.streaming_kpis(PlayData(spark, data_dir).plays)


def artist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist mart with a dense rank by plays."""
    data = PlayData(spark, data_dir)
    return published(spark, marts.artist_performance(data.fact, data.dim_tracks),
                     "mart_artist_performance")


def genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre mart with a dense rank by plays."""
    data = PlayData(spark, data_dir)
    return published(spark, marts.genre_performance(data.fact, data.dim_tracks),
                     "mart_genre_performance")


def subscription_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier mart with each tier's share of all plays."""
    data = PlayData(spark, data_dir)
    return published(spark, marts.subscription_performance(data.fact),
                     "mart_subscription_performance")


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track mart with attributes and a dense rank by plays."""
    data = PlayData(spark, data_dir)
    return published(spark, marts.track_popularity(data.fact, data.dim_tracks),
                     "mart_track_popularity")


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """User mart per user and tier with the user's favourite device."""
    data = PlayData(spark, data_dir)
    return published(spark, marts.user_engagement(data.fact), "mart_user_engagement")


def favorite_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's most used device across all plays."""
    return marts.favorite_device(PlayData(spark, data_dir).fact)


# ---------------------------------------------------------------------------
# Whole transform job and the model tests.


@dataclass
class ModelBuild:
    """Stored relations of one build, their row counts and the model tests."""
    tables: dict
    row_counts: dict
    tests: DataFrame

    @property
    def passed(self) -> bool:
        return self.tests.where(~F.col("passed")).limit(1).count() == 0


def run_model_build(data: PlayData, root: str, strict: bool = False) -> ModelBuild:
    """Stage, enrich, build the fact, dimensions, KPI view and marts, then test them.

    Staged and enriched rows are published as views; the fact (partitioned
    by play date), the three dimensions and the five marts are written under
    ``root``, replacing earlier copies. The marts read the stored fact and
    dimensions rather than recomputing them. The model tests run after the
    build; with ``strict`` a failing test raises once every test has run.
    """
    spark = data.spark
    counts = {}
    views = {"stage_catalog": data.catalog_staged, "stage_events": data.events_staged,
             "dedupe_catalog": data.tracks, "enriched_plays": data.plays}
    for name, df in views.items():
        publish_view(df, name)
    counted = spark.createDataFrame([], "model string, row_count bigint")
    for name, df in views.items():
        counted = counted.unionByName(df.agg(F.count(F.lit(1)).alias("row_count"))
                                      .select(F.lit(name).alias("model"), "row_count"))
    counts.update({r["model"]: r["row_count"] for r in counted.collect()})
    tables = {}
    tables["fact_streams_full"] = published(spark, data.fact, "fct_streams", ["stream_date"], spread_by="event_id",
                                            path=f"{root}/fct_streams")
    fact = tables["fact_streams_full"]
    tables["dim_users"] = published(spark, star.dim_users(fact), "dim_users", path=f"{root}/dim_users")
    tables["dim_tracks"] = published(spark, data.dim_tracks, "dim_tracks", path=f"{root}/dim_tracks")
    tables["dim_dates"] = published(spark, star.dim_dates(fact), "dim_dates", path=f"{root}/dim_dates")
    dims = tables["dim_tracks"]
    kpis = publish_view(marts.streaming_kpis(spark.table("enriched_plays")), "marts_streaming_kpis")
    marts_to_build = {
        "artist_performance": ("mart_artist_performance", marts.artist_performance(fact, dims)),
        "genre_performance": ("mart_genre_performance", marts.genre_performance(fact, dims)),
        "subscription_performance": ("mart_subscription_performance",
                                     marts.subscription_performance(fact)),
        "track_popularity": ("mart_track_popularity", marts.track_popularity(fact, dims)),
        "user_engagement": ("mart_user_engagement", marts.user_engagement(fact)),
    }
    for key, (table, df) in marts_to_build.items():
        tables[key] = published(spark, df, table, path=f"{root}/{table}")
    tables["streaming_kpis"] = kpis
    for key in ("fact_streams_full", "dim_users", "dim_tracks", "dim_dates", "streaming_kpis",
                *marts_to_build):
        counts[key] = tables[key].count()
    tests = quality.star_schema_tests(tables["dim_users"], tables["dim_tracks"], fact)
    build = ModelBuild(tables, counts, tests)
    if strict:
        quality.enforce_gate({"models": tests})
    return build


MODEL_ORDER = ["stage_catalog", "stage_events", "dedupe_catalog", "enriched_plays", "fact_streams_full",
               "dim_users", "dim_tracks", "dim_dates", "streaming_kpis", "artist_performance",
               "genre_performance", "subscription_performance", "track_popularity", "user_engagement"]


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole transform job; one row per built relation with its row count.

    The model tests run after the build and their failures are reported in
    the log of the run (the raw plays fail several of them by design).
    """
    data = PlayData(spark, data_dir)
    build = run_model_build(data, fresh_dir(spark, "model_build"))
    rows = [(name, int(build.row_counts[name])) for name in MODEL_ORDER]
    failed = quality.failed_checks({"models": build.tests})
    if failed:
        log.warning("model tests failed: %s", ", ".join(failed))
    return spark.createDataFrame(rows, "model string, row_count bigint")


def star_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 model tests on the user, track and fact tables; failures are also logged."""
    data = PlayData(spark, data_dir)
    tests = quality.star_schema_tests(data.dim_users, data.dim_tracks, data.fact).checkpoint()
    failed = quality.failed_checks({"models": tests})
    if failed:
        log.warning("model tests failed: %s", ", ".join(failed))
    return tests


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners of every week."""
    return marts.weekly_active_users(PlayData(spark, data_dir).fact)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention mart: how many users of each monthly cohort still play in later months."""
    return published(spark, listeners.retention_cohorts(PlayData(spark, data_dir).fact), "mart_retention_cohorts")


def premium_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listeners turn from Free to Premium each month, and how many go back."""
    return listeners.premium_conversion(PlayData(spark, data_dir).fact)


def track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unplayed tracks for every user, by taste learnt from all plays; both are stored as tables."""
    data = PlayData(spark, data_dir)
    taste = published(spark, recommendations.listening_taste(data.events_staged, data.tracks), "listening_taste")
    return published(spark, recommendations.recommend_tracks(taste), "track_recommendations")


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls in each of the fact's ten required columns."""
    return quality.not_null_check(PlayData(spark, data_dir).fact, schemas.FACT_COLUMNS)


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play ids occurring more than once in the fact."""
    return quality.unique_check(PlayData(spark, data_dir).fact, "event_id")


def accepted_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier and device values of the fact outside the accepted lists."""
    return quality.accepted_values_check(
        PlayData(spark, data_dir).fact,
        {"subscription_type": schemas.ACCEPTED_TIERS, "device_type": schemas.ACCEPTED_DEVICES})


def relationships_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose user or track has no row in its dimension."""
    data = PlayData(spark, data_dir)
    return quality.relationships_check(
        data.fact, [("user_id", "dim_users", data.dim_users), ("track_id", "dim_tracks", data.dim_tracks)])


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the catalog checks and the model tests per suite."""
    data = PlayData(spark, data_dir)
    return quality.quality_gate({
        "catalog": quality.validate_clean_catalog(data.catalog_clean),
        "models": quality.star_schema_tests(data.dim_users, data.dim_tracks, data.fact)})
