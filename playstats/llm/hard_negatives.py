"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Every row stores its angles to a few reference directions. By the triangle
inequality, the angle between an anchor and a row lies between the difference
and the sum of their angles to the same direction. With the lengths of both
vectors this bounds their inner product. Rows with similar angles are bounded
together, and only those whose bounds overlap an anchor's score window are
scored, in whole numbers.

Anchors travel to the rows in blocks of bounded size; the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.similarity import stored

REFERENCES = 16
ANCHOR_BLOCK = 2048
_SAMPLE = 1000
_TILE = 128
_EXACT = 2.0 ** 53
_LONGEST = 2.0 ** 31
# Arc cosines of rounded numbers are off by less than this.
_ROUNDING = 1e-6
_FOUND = "query int, vec_id bigint, score bigint"


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and the vector in whole numbers, with its length, for every row that can take part."""
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (rows.filter(usable)
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))
            .filter(F.col("length") < _LONGEST))


def spread_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` directions among the vectors, each far from those chosen before it."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return units
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def angles_to(directions: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The angle of each vector to each direction; a vector of zeros counts as at right angles."""
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(lengths, 1)[:, None], -1, 1))


@dataclass
class Queries:
    """Anchors of one vector size, each with the lowest and highest score it looks for."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _score_bounds(queries: Queries, angles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each query can have with any row of a tile."""
    least, most = angles.min(axis=0), angles.max(axis=0)
    apart = np.maximum(queries.angles - most, least - queries.angles).max(axis=1, initial=0.0)
    reach = np.minimum(queries.angles + most, 2 * np.pi - queries.angles - least).min(axis=1, initial=np.pi)
    near = np.cos(np.maximum(apart - _ROUNDING, 0))
    far = np.cos(np.minimum(reach + _ROUNDING, np.pi))
    short, long = queries.lengths * lengths.min(), queries.lengths * lengths.max()
    slack = 1 + _ROUNDING * long
    return np.where(far >= 0, far * short, far * long) - slack, np.where(near >= 0, near * long, near * short) + slack


class _Best:
    """The ``k`` best rows of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: Queries, k: int):
        self.k, self.low = k, queries.low.copy()
        self.found, self.held, self.room = [np.zeros((3, 0), np.int64)], 0, 8 * k * len(queries.ids) + 100_000

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.found.append(np.stack((query, ids, scores)))
        self.held += len(query)
        if self.held > self.room:
            self.trim()

    def trim(self) -> np.ndarray:
        query, ids, scores = np.concatenate(self.found, axis=1)
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        last = place == self.k - 1
        self.low[query[last]] = np.maximum(self.low[query[last]], scores[last])
        kept = np.stack((query, ids, scores))[:, place < self.k]
        self.found, self.held = [kept], 0
        return kept


def _tiles(angles: np.ndarray) -> Iterator[np.ndarray]:
    """Rows in groups that lie in similar directions."""
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1))) if angles.shape[1] else np.arange(len(angles))
    for start in range(0, len(order), _TILE):
        yield order[start:start + _TILE]


def _search(queries: Queries, k: int, same_label: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Find each query's ``k`` best rows with a score in its window and the same or another label."""
    size = queries.vectors.shape[1]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(queries, k)
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, size)
            angles = batch["angles"].flatten().to_numpy().reshape(batch.num_rows, queries.angles.shape[1])
            ids, labels, lengths = (batch[name].to_numpy() for name in ("vec_id", "label", "length"))
            for rows in _tiles(angles):
                lowest, highest = _score_bounds(queries, angles[rows], lengths[rows])
                asked = np.flatnonzero((highest >= best.low) & (lowest <= queries.high))
                if not len(asked):
                    continue
                exact = queries.lengths[asked].max() * lengths[rows].max() < _EXACT
                kind = np.float64 if exact else np.int64
                scores = (queries.vectors[asked].astype(kind) @ vectors[rows].T.astype(kind)).astype(np.int64)
                fits = (scores >= best.low[asked, None]) & (scores <= queries.high[asked, None])
                fits &= (queries.labels[asked, None] == labels[rows]) == same_label
                fits &= queries.ids[asked, None] != ids[rows]
                query, row = np.nonzero(fits)
                best.add(asked[query], ids[rows[row]], scores[query, row])
        query, ids, scores = best.trim()
        yield pa.record_batch([pa.array(query.astype(np.int32)), pa.array(ids), pa.array(scores)], ["query", "vec_id", "score"])

    return find


def _ranked(rows: DataFrame, queries: Queries, k: int, same_label: bool) -> DataFrame:
    """``query``, ``rank``, ``vec_id`` and ``score`` of the best ``k`` rows of each query."""
    found = rows.select("vec_id", "label", "vector", "length", "angles").mapInArrow(_search(queries, k, same_label), _FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _mine_block(rows: DataFrame, anchors: Queries, positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    spark = rows.sparkSession
    # At most ``positives`` rows for each anchor of the block.
    pairs = _ranked(rows, anchors, positives, True).select("query", "vec_id", "score").toArrow()
    query, ids, scores = (pairs[name].to_numpy() for name in ("query", "vec_id", "score"))
    windows = Queries(*(part[query] for part in (anchors.ids, anchors.labels, anchors.vectors, anchors.lengths, anchors.angles)),
                      low=np.array([-(-int(s) * percent[0] // 100) for s in scores], np.int64),
                      high=np.array([int(s) * percent[1] // 100 for s in scores], np.int64))
    named = spark.createDataFrame(pa.table({
        "query": pa.array(np.arange(len(query)), pa.int32()), "anchor_id": pa.array(anchors.ids[query]),
        "positive_id": pa.array(ids), "positive_score": pa.array(scores)}))
    return _ranked(rows, windows, negatives, False).join(named, "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The best-scoring rows of another label for each anchor and positive, within a share of the positive's score.

    ``rows`` and ``anchors`` have vec_id, label and embedding; ``anchors`` are
    the queries and also belong to ``rows``. Scores are inner products of the
    vectors times ``scale``, rounded down. An anchor's positives are the best
    ``positives`` other rows of its label. Its negatives for a positive are
    the best ``negatives`` rows of other labels that score between
    ``percent`` of it. Equal scores go to the smaller vec_id. All rows are
    searched; none is left out by the bounds that could qualify.

    Rows without an id, a label or a vector, with a null or non-finite
    component, or longer than 2**31 after scaling take no part. Vectors of different
    sizes have no score together. An anchor id that repeats is used once, with
    its smallest label and vector. Without a positive or a row in its window,
    an anchor has no result. Other columns are not read.
    """
    spark, block = rows.sparkSession, F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20))
    plain = stored(whole_vectors(rows, scale))
    asked = stored(whole_vectors(anchors, scale).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "length")).alias("row"))
                   .select("vec_id", "row.*", F.size("row.vector").alias("dimensions"), block.alias("block")))
    results = []
    for sizes in asked.groupBy("dimensions").agg(F.count("*").alias("n")).collect():
        own = plain.filter(F.size("vector") == sizes.dimensions)
        share = max(own.count() // _SAMPLE, 1)
        sample = own.filter(F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(share)) == 0).select("vector").toArrow()["vector"]
        directions = spread_directions(_matrix(sample, sizes.dimensions), REFERENCES)
        known = stored(own.withColumn("angles", _angles(directions)("vector", "length")))
        blocks = -(-sizes.n // ANCHOR_BLOCK)
        for number in range(blocks):
            chosen = asked.filter((F.col("dimensions") == sizes.dimensions) & (F.col("block") % blocks == number)).toArrow()
            if len(chosen):
                queries = _queries(chosen, sizes.dimensions, directions)
                results.append(_mine_block(known, queries, positives, negatives, percent))
    if not results:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                         "positive_score bigint, negative_score bigint")
    return reduce(DataFrame.union, results)


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    values = [chunk.flatten().to_numpy() for chunk in vectors.chunks]
    return np.concatenate([np.zeros(0, np.int64), *values]).reshape(len(vectors), size)


def _angles(directions: np.ndarray):
    def measure(vectors: pa.Array, lengths: pa.Array) -> pa.Array:
        matrix = vectors.flatten().to_numpy().reshape(len(vectors), directions.shape[1])
        angles = angles_to(directions, matrix, lengths.to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * len(directions)), pa.array(angles.ravel()))

    return F.arrow_udf(measure, "array<double>")


def _queries(chosen: pa.Table, size: int, directions: np.ndarray) -> Queries:
    vectors, lengths = _matrix(chosen["vector"], size), chosen["length"].to_numpy()
    anything = np.full(len(vectors), np.iinfo(np.int64).max)
    return Queries(chosen["vec_id"].to_numpy(), chosen["label"].to_numpy(), vectors, lengths,
                   angles_to(directions, vectors, lengths), -anything, anything)
