"""Ingest jobs: land, profile, clean, validate and load the catalog; load the plays.

The catalog job writes nothing to the bronze layer unless every catalog
check passes; all checks are evaluated before that decision.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats import schemas
from playstats.functions import timestamp_to_epoch_micros
from playstats.operators import exploration, quality, staging
from playstats.plans.common import published
from playstats.plans.context import PlayData
from playstats.session import fresh_dir
from playstats.sources import (enforce_schema, land_raw, load_bronze, load_result_frame, read_table,
                               write_parquet)

log = logging.getLogger(__name__)


@dataclass
class CatalogIngestResult:
    raw_path: str
    processed_path: str
    bronze_path: str
    profile: DataFrame
    report: DataFrame
    checks: DataFrame
    bronze: DataFrame
    source_rows: int
    loaded_rows: int


def run_catalog_ingest(spark: SparkSession, source: str, root: str,
                       table: str = "bronze_music_metadata") -> CatalogIngestResult:
    """Land the raw catalog, profile it, clean it, validate it and load it as bronze.

    ``root`` receives ``raw/``, ``processed/`` and ``bronze/``. The gate runs
    every catalog check before deciding; on any failure it raises and the
    bronze table is not written.
    """
    raw_path, processed_path, bronze_path = f"{root}/raw/catalog", f"{root}/processed/catalog", \
        f"{root}/bronze/catalog"
    land_raw(spark, source, raw_path)
    raw = spark.read.parquet(raw_path)
    write_parquet(exploration.catalog_profile(raw), f"{root}/reports/catalog_profile")
    profile = spark.read.parquet(f"{root}/reports/catalog_profile")
    clean = _clean_from(raw)
    write_parquet(clean, processed_path)
    processed = spark.read.parquet(processed_path)
    write_parquet(quality.cleaning_report(raw, processed), f"{root}/reports/cleaning_report")
    report = spark.read.parquet(f"{root}/reports/cleaning_report")
    log.info("catalog cleaning: %s", report.first().asDict())
    write_parquet(quality.validate_clean_catalog(processed), f"{root}/reports/catalog_checks")
    checks = spark.read.parquet(f"{root}/reports/catalog_checks")
    quality.enforce_gate({"catalog": checks})
    result = load_bronze(processed, table, bronze_path)
    bronze = spark.table(table)
    return CatalogIngestResult(raw_path, processed_path, bronze_path, profile, report, checks, bronze,
                               result.source_rows, result.loaded_rows)


def _clean_from(raw: DataFrame) -> DataFrame:
    return staging.clean_catalog(enforce_schema(raw, schemas.RAW_CATALOG, extra="keep"))


def catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole catalog job; returns the bronze catalog."""
    data = PlayData(spark, data_dir)
    result = run_catalog_ingest(spark, data.path(data.CATALOG), fresh_dir(spark, "catalog_ingest"))
    return result.bronze


def land_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered catalog stored unchanged; table ``raw_music_metadata`` is always the latest copy."""
    data = PlayData(spark, data_dir)
    dest = fresh_dir(spark, "raw_catalog")
    land_raw(spark, data.path(data.CATALOG), dest, table="raw_music_metadata")
    return spark.read.parquet(dest)


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog, stored as table ``processed_music_metadata`` in place of the last one; logs the cleaning report."""
    data = PlayData(spark, data_dir)
    processed = published(spark, data.catalog_clean, "processed_music_metadata")
    log.info("catalog cleaning: %s", quality.cleaning_report(data.catalog_raw, processed).first().asDict())
    return processed


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, kept and removed catalog rows, and the kept columns."""
    data = PlayData(spark, data_dir)
    return quality.cleaning_report(data.catalog_raw, data.catalog_clean)


def validate_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog expectations and the duplicate-rate rule, one row per check.

    Every check is evaluated first; the job then fails if any check failed.
    """
    checks = quality.validate_clean_catalog(PlayData(spark, data_dir).catalog_clean)
    quality.enforce_gate({"catalog": checks})
    return checks


def load_catalog_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the bronze catalog table and reconcile its rows with the source."""
    data = PlayData(spark, data_dir)
    result = load_bronze(data.catalog_clean, "bronze_music_metadata", fresh_dir(spark, "bronze_catalog"))
    return load_result_frame(spark, result)


def bronze_events(events: DataFrame) -> DataFrame:
    """Plays in the bronze layout: play time as epoch microseconds, no zone."""
    return events.select(*[timestamp_to_epoch_micros(c).alias(c) if c == "stream_timestamp" else F.col(c)
                           for c in events.columns])


def run_events_ingest(spark: SparkSession, source: str, root: str,
                      table: str = "bronze_streaming_events", strict: bool = True):
    """Read the plays with their declared schema and load them as the bronze table.

    A missing file or column is an error; so is a loaded row count that
    differs from the source's (unless ``strict`` is off, for reporting).
    """
    events = read_table(spark, source, schemas.EVENTS)
    return load_bronze(bronze_events(events), table, f"{root}/bronze/events", strict=strict)


def events_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze load of the plays; one row of source, loaded and matched."""
    data = PlayData(spark, data_dir)
    result = run_events_ingest(spark, data.path(data.EVENTS), fresh_dir(spark, "events_ingest"))
    return load_result_frame(spark, result)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows of the plays against the rows read back from their bronze table."""
    data = PlayData(spark, data_dir)
    result = run_events_ingest(spark, data.path(data.EVENTS), fresh_dir(spark, "events_ingest"),
                               strict=False)
    return quality.load_reconciliation(spark, result.source_rows, result.loaded_rows)


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the delivered catalog before cleaning."""
    return exploration.catalog_profile(PlayData(spark, data_dir).catalog_delivered)


def duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often delivered catalog track ids repeat."""
    return quality.duplicate_key_profile(PlayData(spark, data_dir).catalog_delivered, "track_id")


def duplicate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 cleaned catalog rows whose four-column key repeats."""
    return quality.duplicate_sample(PlayData(spark, data_dir).catalog_clean, quality.CATALOG_KEY, 20)


def duplicate_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus catalog rows on the four-column key against the 1% limit."""
    return quality.duplicate_rate_check(PlayData(spark, data_dir).catalog_clean)


def columns_exist_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog has the required columns."""
    return quality.columns_exist_check(PlayData(spark, data_dir).catalog_clean,
                                       quality.CATALOG_REQUIRED_COLUMNS)


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog is not empty."""
    return quality.row_count_check(PlayData(spark, data_dir).catalog_clean, 1)


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus play rows repeating another row in every column."""
    return quality.duplicate_row_count(PlayData(spark, data_dir).events_raw)
