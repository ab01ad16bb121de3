"""Approximate queries stay within their stated error of the exact answers."""

import os

import numpy as np
from pyspark.sql import functions as F

from playstats.plans import dashboard, exploration
from playstats.plans.dashboard import SelectionData


def test_monthly_listeners_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r["month"]: r for r in dashboard.monthly_listeners_approx(spark, data_dir).collect()}
    valid = SelectionData(spark, data_dir).valid
    exact = {r["month"]: r for r in valid.groupBy(F.trunc(F.to_date("stream_timestamp"), "month").alias("month"))
             .agg(F.count_distinct("user_id").alias("u"), F.count_distinct("event_id").alias("e")).collect()}
    assert set(approx) == set(exact)
    for month, row in exact.items():
        assert abs(approx[month]["approx_users"] - row["u"]) <= 0.05 * row["u"]
        assert abs(approx[month]["approx_streams"] - row["e"]) <= 0.05 * row["e"]


def test_approximate_quartiles_within_one_percent_of_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r["column_name"]: r for r in exploration.numeric_profile_approx(spark, data_dir).collect()}
    exact = {r["column_name"]: r for r in exploration.numeric_profile(spark, data_dir).collect()}
    plays = SelectionData(spark, data_dir).data.plays
    for name in ("event_id", "user_id", "stream_duration_seconds"):
        values = np.sort(np.array([r[0] for r in plays.select(name).where(F.col(name).isNotNull()).collect()],
                                  dtype=float))
        n = len(values)
        assert approx[name]["count"] == exact[name]["count"] == n
        assert abs(approx[name]["mean"] - exact[name]["mean"]) <= 1e-9 * abs(exact[name]["mean"])
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            lo = np.searchsorted(values, approx[name][q], side="left")
            hi = np.searchsorted(values, approx[name][q], side="right") - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
