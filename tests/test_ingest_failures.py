"""Stored datasets have one current copy, and faulty inputs stop a load before anything is published."""

import os

import pytest
from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators import quality
from playstats.plans import ingest
from playstats.sources import LoadMismatch, SchemaMismatch, load_bronze, read_table, tables


@pytest.mark.parametrize("job, table", [(ingest.land_raw_catalog, "raw_music_metadata"),
                                        (ingest.clean_catalog, "processed_music_metadata")])
def test_second_run_replaces_the_named_dataset(spark, data_root, job, table):
    first = job(spark, os.path.join(data_root, "odd"))
    rows = first.count()
    second = job(spark, os.path.join(data_root, "sf0.001"))
    assert spark.table(table).count() == second.count()
    assert spark.table(table).exceptAll(second).isEmpty()
    assert first.count() == rows  # whoever still reads the earlier copy is not disturbed


def test_missing_source_and_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tables.land_raw(spark, str(tmp_path / "none"), str(tmp_path / "raw"))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "none"))
    spark.range(3).withColumnRenamed("id", "event_id").write.parquet(str(tmp_path / "events"))
    with pytest.raises(SchemaMismatch, match="user_id"):
        read_table(spark, str(tmp_path / "events"), schemas.EVENTS)


def test_load_mismatch_is_an_error(spark, tmp_path, monkeypatch):
    publish = tables.publish_table
    monkeypatch.setattr(tables, "publish_table", lambda df, name, path: publish(df, name, path) + 1)
    with pytest.raises(LoadMismatch, match="4 source rows, 3 loaded"):
        load_bronze(spark.range(3), "bronze_mismatch", str(tmp_path / "bronze"))


def test_failed_catalog_check_leaves_no_bronze_table(spark, data_root, tmp_path):
    catalog = spark.read.parquet(os.path.join(data_root, "sf0.001", "track_catalog.parquet"))
    catalog.union(catalog).withColumn("row_index", F.monotonically_increasing_id()).write.parquet(str(tmp_path / "twice"))
    with pytest.raises(quality.QualityGateError, match="duplicate_rate"):
        ingest.run_catalog_ingest(spark, str(tmp_path / "twice"), str(tmp_path / "lake"), table="bronze_refused")
    assert not spark.catalog.tableExists("bronze_refused")
    assert not (tmp_path / "lake" / "bronze").exists()
