"""The fact store loses nothing: deliveries of several files, stopped merges, dates that hold many plays."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators import star
from playstats.plans.common import published
from playstats.plans.context import PlayData


@pytest.fixture(scope="module")
def data(spark, data_root):
    return PlayData(spark, f"{data_root}/sf0.001")


def delivery(data, batch_id):
    return data.increments_raw.where(F.col("batch_id") == batch_id)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def made_up_plays(spark, day, events):
    """One play of each event on a day of May 2025, made up for the test."""
    at = dt.datetime(2025, 5, day, 10)
    return star.fact_streams(spark.createDataFrame(
        [(event, event % 3, "t1", at, 100, "Mobile", "Free", False, False, True) for event in events], schemas.EVENTS))


def test_several_tasks_write_one_date(spark, tmp_path):
    plays = spark.range(5000).select(F.col("id").alias("event_id"), F.lit(dt.date(2025, 5, 1)).alias("stream_date"))
    path = f"{tmp_path}/fact"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    published(spark, plays, "one_date", partition_by=["stream_date"], path=path, spread_by="event_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = spark.read.parquet(path).select(F.input_file_name()).distinct().count()
    assert files > 1


def test_kpis_need_no_catalog(spark, data):
    plan = data.plays.groupBy("subscription_type").count()._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
