"""Exact quantiles, histogram bins and the stratified split against brute force."""

import math

import numpy as np
import pytest

from playstats.operators import exploration


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    values = [float(x) for x in rng.integers(-50, 5000, size=3001)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exploration.exact_quantiles(df, "x", (0.25, 0.5, 0.75, 0.85)).first()
    want = np.quantile(np.array([v for v in values if v is not None]), [0.25, 0.5, 0.75, 0.85])
    assert [got[f"q{i}"] for i in range(4)] == pytest.approx(list(want))


def test_histogram_bins_cover_min_to_max(spark):
    counts = spark.createDataFrame([(i, n) for i, n in enumerate([1, 2, 2, 3, 31])], "user_id long, plays long")
    rows = exploration.histogram(counts, "plays", 30).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r["users"] for r in rows) == 5
    assert rows[0]["lower"] == 1.0 and rows[-1]["upper"] == pytest.approx(31.0)
    assert rows[-1]["users"] == 1
    same = spark.createDataFrame([(1, 4), (2, 4)], "user_id long, plays long")
    flat = exploration.histogram(same, "plays", 30).collect()
    assert sum(r["users"] for r in flat) == 2


def test_grouped_quantiles_match_numpy_per_group(spark):
    rng = np.random.default_rng(11)
    rows = [("a", float(x)) for x in rng.normal(0, 10, 500)] + [("b", float(x)) for x in rng.integers(0, 3, 41)]
    rows += [("c", 5.0), ("b", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: [r["q0"], r["q1"], r["q2"]] for r in exploration.grouped_exact_quantiles(df, "k", "x").collect()}
    for key in ("a", "b", "c"):
        vals = np.array([x for k, x in rows if k == key and x is not None])
        assert got[key] == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.75])))


def test_numeric_profile_matches_numpy(spark):
    import datetime as dt
    base = dt.datetime(2025, 1, 1)
    rows = [(i, i % 7, (i * 37) % 600 if i % 11 else None, base + dt.timedelta(seconds=i * 3599)) for i in range(1, 400)]
    plays = spark.createDataFrame(rows, "event_id long, user_id long, stream_duration_seconds long, "
                                        "stream_timestamp timestamp_ntz")
    got = {r["column_name"]: r for r in exploration.numeric_profile(plays).collect()}
    durs = np.array([r[2] for r in rows if r[2] is not None], dtype=float)
    d = got["stream_duration_seconds"]
    assert d["count"] == len(durs) and d["mean"] == pytest.approx(durs.mean())
    assert d["std"] == pytest.approx(durs.std(ddof=1))
    assert [d["q25"], d["q50"], d["q75"]] == pytest.approx(list(np.quantile(durs, [0.25, 0.5, 0.75])))
    secs = np.array([(r[3] - dt.datetime(1970, 1, 1)).total_seconds() for r in rows])
    t = got["stream_timestamp"]
    assert t["std"] is None and t["min"] == secs.min() and t["q50"] == pytest.approx(np.quantile(secs, 0.5))


def test_quartiles_with_one_value_on_most_rows(spark):
    rows = [("a", 7.0)] * 3000 + [("a", float(i)) for i in range(1000)] + [("b", 1.0), ("b", 2.0), ("c", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r["k"]: [r["q0"], r["q1"], r["q2"]] for r in exploration.grouped_exact_quantiles(df, "k", "x", partitions=5).collect()}
    values = [x for k, x in rows if k == "a"]
    assert got == {"a": list(np.quantile(values, [0.25, 0.5, 0.75])), "b": [1.25, 1.5, 1.75]}
