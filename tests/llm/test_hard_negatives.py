"""Mined hard negatives against scoring every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playstats.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain_negatives(rows, anchors, positives=5, negatives=3):
    usable = lambda row: None not in row and all(x is not None and np.isfinite(x) for x in row[1])
    whole = [(i, [int(np.floor(256 * np.float64(np.float32(x)))) for x in v], label) for i, v, label in filter(usable, rows)]
    found = []
    for anchor, vector, label in whole:
        if anchor not in anchors:
            continue
        others = sorted((-sum(a * b for a, b in zip(v, vector)), i, other) for i, v, other in whole
                        if i != anchor and len(v) == len(vector))
        for best, positive, _ in [row for row in others if row[2] == label][:positives]:
            fits = [row for row in others if row[2] != label and 50 * -best <= 100 * -row[0] <= 95 * -best][:negatives]
            found += [(anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(found)


def mined(spark, rows, anchors, **options):
    table = spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("mine") for name in ("length", "angles", "vector")})
    found = hard_negatives.mine_hard_negatives(table, table.filter(F.col("vec_id").isin(list(anchors))), **options)
    return sorted(map(tuple, found.collect()))


def clusters(count, size, seed):
    """Made-up vectors around a few centres, with ties and both labels in each cluster."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, size))
    vectors = centres[rng.integers(0, 6, count)] + rng.normal(size=(count, size)) * 0.4
    vectors[::10] = vectors[0]
    return [(i, v.astype(np.float32).tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, rng.integers(0, 3, count)))]


def test_mining_equals_scoring_every_row(spark):
    rows, anchors = clusters(700, 8, 3), set(range(0, 700, 20))
    expected = plain_negatives(rows, anchors)
    assert len(expected) > 100
    assert mined(spark, rows, anchors) == expected


def test_small_blocks_of_anchors_find_the_same(spark, monkeypatch):
    rows, anchors = clusters(200, 4, 5), set(range(0, 200, 5))
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 16)
    assert mined(spark, rows, anchors) == plain_negatives(rows, anchors)


def test_odd_vectors(spark):
    """Nulls, infinities, zeros, empty and huge vectors, other sizes, and an anchor without company."""
    rows = clusters(60, 3, 7) + [
        (100, None, 1), (101, [1.0, None, 2.0], 1), (102, [float("nan"), 0.0, 0.0], 1), (103, [float("inf"), 0.0, 0.0], 1),
        (104, [0.0, 0.0, 0.0], 1), (105, [0.0, 0.0, 0.0], 2), (106, [], 1), (107, [], 1), (108, [], 2), (109, [1.0, 2.0], 1),
        (110, [3e5, 1.0, 0.0], 1), (111, [3e5, 0.0, 1.0], 1), (112, [2e5, 0.0, 1.0], 2), (None, [1.0, 1.0, 1.0], 1),
        (113, [1.0, 1.0, 1.0], None), (114, [1.0, 1.0, 1.0], 99)]
    anchors = set(range(0, 60, 7)) | set(range(100, 115))
    assert mined(spark, rows, anchors) == plain_negatives(rows, anchors)
    assert mined(spark, rows + [(115, [1e38, 0.0, 0.0], 1)], anchors) == plain_negatives(rows, anchors)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_nothing_to_search(spark, rows):
    assert mined(spark, rows, {1}) == []
