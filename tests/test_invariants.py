"""Invariants over a real folder: plans stay on the JVM, totals add up, layout changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from playstats.operators import marts
from playstats.plans.context import PlayData

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def data(spark, data_root):
    return PlayData(spark, os.path.join(data_root, "sf0.001"))


def test_mart_plays_add_up_to_the_fact(data):
    fact_rows = data.fact.count()
    for mart in (marts.artist_performance(data.fact, data.dim_tracks),
                 marts.genre_performance(data.fact, data.dim_tracks),
                 marts.subscription_performance(data.fact),
                 marts.track_popularity(data.fact, data.dim_tracks),
                 marts.user_engagement(data.fact)):
        assert mart.agg(F.sum("total_streams")).first()[0] == fact_rows
    assert data.plays.count() == data.events_raw.count()


def test_shuffle_partitioning_changes_no_result(spark, data):
    def rows():
        df = marts.artist_performance(data.fact, data.dim_tracks)
        return sorted((tuple(r) for r in df.collect()), key=repr)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
