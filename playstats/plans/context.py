"""The relations of one data folder, built lazily as DataFrame plans.

``PlayData`` reads the four input tables of a folder with their declared
schemas and derives the staged, enriched and star-schema relations from
them. Nothing runs until a result is written or collected, so each query
is one logical plan that Catalyst prunes and pushes down as a whole.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playstats import schemas
from playstats.operators import star, staging
from playstats.session import apply_job_settings, checkpoint_dir, table_path
from playstats.sources import read_table, scan_parquet


class PlayData:
    """Input tables of a data folder and the models derived from them."""

    CATALOG = "track_catalog"
    EVENTS = "listening_events"
    INCREMENTS = "event_increments"
    SELECTIONS = "filter_selections"

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        apply_job_settings(spark)
        checkpoint_dir(spark)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    # inputs -------------------------------------------------------------
    @cached_property
    def catalog_delivered(self) -> DataFrame:
        """The catalog exactly as delivered, every column."""
        return scan_parquet(self.spark, self.path(self.CATALOG))

    @cached_property
    def catalog_raw(self) -> DataFrame:
        """The delivered catalog with its declared columns checked and typed."""
        return read_table(self.spark, self.path(self.CATALOG), schemas.RAW_CATALOG, extra="keep")

    @cached_property
    def events_raw(self) -> DataFrame:
        return read_table(self.spark, self.path(self.EVENTS), schemas.EVENTS)

    @cached_property
    def increments_raw(self) -> DataFrame:
        return read_table(self.spark, self.path(self.INCREMENTS), schemas.INCREMENTS)

    @cached_property
    def selections(self) -> DataFrame:
        return read_table(self.spark, self.path(self.SELECTIONS), schemas.SELECTIONS)

    # staged and enriched ------------------------------------------------
    @cached_property
    def catalog_clean(self) -> DataFrame:
        return staging.clean_catalog(self.catalog_raw)

    @cached_property
    def catalog_staged(self) -> DataFrame:
        return staging.stage_catalog(self.catalog_clean)

    @cached_property
    def tracks(self) -> DataFrame:
        """One catalog row per track id."""
        return staging.dedupe_catalog(self.catalog_staged)

    @cached_property
    def events_staged(self) -> DataFrame:
        return staging.stage_events(self.events_raw)

    @cached_property
    def plays(self) -> DataFrame:
        """Enriched plays: every staged play with its track's attributes."""
        return staging.enrich_plays(self.events_staged, self.tracks)

    # star schema --------------------------------------------------------
    @cached_property
    def fact(self) -> DataFrame:
        """The play fact; built from staged events, equal to building it from enriched plays."""
        return star.fact_streams(self.events_staged)

    @cached_property
    def dim_users(self) -> DataFrame:
        return star.dim_users(self.events_staged)

    @cached_property
    def dim_tracks(self) -> DataFrame:
        """Played tracks with their attributes. The catalog has one row per track, so plays are not joined."""
        played = self.events_staged.select("track_id").distinct()
        return (played.join(self.tracks, "track_id", "left")
                .select("track_id", *schemas.TRACK_ATTRIBUTES))

    @cached_property
    def dim_dates(self) -> DataFrame:
        return star.dim_dates(self.fact)
