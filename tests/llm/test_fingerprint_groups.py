"""SimHash groups against a comparison of every pair, crowded cells included."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from playstats.llm import bit_fingerprints


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_in_reach(values, ids):
    """For each value, the smallest id that steps of at most three bits lead to."""
    group = list(ids)
    close = np.bitwise_count(np.array(values, np.uint64)[:, None] ^ np.array(values, np.uint64)) <= 3
    while True:
        lower = [min(group[j] for j in np.flatnonzero(row)) for row in close]
        if lower == group:
            return group
        group = lower


def test_documents_are_grouped_as_by_comparing_every_pair(odd_docs, no_docs):
    found = [(r.doc_id, r.fingerprint, r.component_id) for r in bit_fingerprints.group_by_fingerprint(odd_docs).collect()]
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in odd_docs.collect()]
    nameless = 1 << 40
    groups = smallest_in_reach([value for _, value in rows], [nameless if i is None else i for i, _ in rows])
    expected = [(i, f"{value:016x}", None if group == nameless else group) for (i, value), group in zip(rows, groups)]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert bit_fingerprints.group_by_fingerprint(no_docs).count() == 0


@pytest.mark.parametrize("crowd", [64, 4])
def test_links_connect_exactly_what_lies_within_three_bits(spark, crowd):
    """A dense cluster, chains three bits apart and single values, with crowded cells or without."""
    rng = np.random.default_rng(1)
    centre = int(rng.integers(0, 2**63))
    flipped = lambda value, bits: value ^ sum(1 << int(b) for b in rng.choice(64, bits, replace=False))
    values = {centre, 0, 2**64 - 1, *(flipped(centre, rng.integers(1, 6)) for _ in range(120))}
    for _ in range(10):
        value = int(rng.integers(0, 2**64, dtype=np.uint64))
        values |= {value, near := flipped(value, 3), flipped(near, 3), flipped(value, 4)}
    values = sorted(values)
    signed = [value - (value >> 63 << 64) for value in values]
    nodes = spark.createDataFrame([(value,) for value in signed], "node bigint")
    links = [(r.a, r.b) for r in bit_fingerprints.linked_fingerprints(nodes, crowd).collect()]
    group = {value: value for value in signed}
    for _ in values:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert [group[value] for value in signed] == smallest_in_reach(values, signed)


def test_embedding_never_exceeds_the_distance_of_the_fingerprints(spark):
    rows = spark.range(2000).select(F.xxhash64("id").alias("x"), F.xxhash64(F.lit(1), "id").alias("y"))
    spots = rows.select("x", "y", bit_fingerprints.embedding("x").alias("p"), bit_fingerprints.embedding("y").alias("q"))
    assert spots.filter("bit_count(p ^ q) > bit_count(x ^ y)").count() == 0
    assert spots.filter("bit_count(p) <> bit_count(x)").count() == 0


def test_cells_are_not_broadcast_however_small_the_table_of_fingerprints(spark, tmp_path, monkeypatch):
    spark.range(1000).select(F.xxhash64("id").alias("node")).write.parquet(f"{tmp_path}/nodes")
    plans, stored = [], bit_fingerprints.similarity.stored

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df)

    monkeypatch.setattr(bit_fingerprints.similarity, "stored", noted)
    bit_fingerprints.linked_fingerprints(spark.read.parquet(f"{tmp_path}/nodes"))
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]
