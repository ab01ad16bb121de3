"""Removal of lines that nearly repeat another line, found by MinHash over character shingles.

Each line gets a signature of its eight-byte shingles. Bands of the signature
bring candidates together, their whole shingle sets are compared, and lines
that are linked directly or through others form a component. The earliest
line of each component stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import byte_text, similarity
from playstats.llm.line_hashing import without_spans
from playstats.session import table_path

SHINGLE_BYTES = 8
# Of the pairs of lines that share just 80 % of their shingles, about one in 10,000 has no band in common.
BANDS = 12
BAND_ROWS = 3
# Most lines around a common hub that one task compares with each other.
FAMILY = 1 << 13
# Bytes of text that are hashed at once, few enough for the processor's cache.
_BLOCK = 1 << 16
_BINS = BANDS * BAND_ROWS
_HALF = np.uint64(32)
_EMPTY = np.uint64(2**64 - 1)
_BAND_FACTORS = np.random.default_rng(8).integers(0, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LINES = "array<struct<node:bigint,start:int,end:int,keys:array<bigint>>>"


def shingles(data: np.ndarray) -> np.ndarray:
    """Every eight bytes in a row as one number."""
    raw = data.tobytes()
    return np.ndarray((max(len(raw) - SHINGLE_BYTES + 1, 0),), "<u8", raw, strides=(1,)) if raw else np.zeros(0, "<u8")


def line_bounds(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each line of at least ``min_bytes`` bytes, without its line feed."""
    ends = np.append(np.flatnonzero(data == 0x0A), len(data))
    starts = np.append(0, ends[:-1] + 1)
    long = ends - starts >= max(min_bytes, SHINGLE_BYTES)
    return starts[long], ends[long]


def signatures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of MinHashes per line: the hashes fall into bins, and each bin keeps its smallest.

    An empty bin takes over the next value to its right, going round.
    """
    counts = ends - starts - SHINGLE_BYTES + 1
    first = np.cumsum(counts) - counts
    hashes = byte_text.mix(shingles(data)[np.repeat(starts - first, counts) + np.arange(counts.sum())])
    bins = (hashes >> _HALF) * np.uint64(_BINS) >> _HALF
    cells = np.repeat(np.arange(len(starts)) * _BINS, counts) + bins.view(np.int64)
    lowest = np.full(len(starts) * _BINS, _EMPTY)
    np.minimum.at(lowest, cells, hashes)
    lowest = lowest.reshape(-1, _BINS)
    sparse = np.flatnonzero((lowest == _EMPTY).any(axis=1))
    places = np.where(lowest[sparse] == _EMPTY, 2 * _BINS, np.arange(_BINS))
    twice = np.concatenate((places, places + _BINS), axis=1)
    following = np.minimum.accumulate(twice[:, ::-1], axis=1)[:, ::-1][:, :_BINS] % _BINS
    lowest[sparse] = np.take_along_axis(lowest[sparse], following, axis=1)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    return byte_text.mix((lowest.reshape(-1, BANDS, BAND_ROWS) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64))


def _blocks(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of consecutive entries of about ``_BLOCK`` together; a larger entry is in a range of its own or ends one."""
    if not len(sizes):
        return []
    block = np.cumsum(sizes) // _BLOCK
    cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(sizes)]
    return list(zip(cuts, cuts[1:]))


def _describe(min_bytes: int):
    def describe(texts: pa.Array) -> pa.Array:
        every = list(byte_text.byte_arrays(texts))
        counts, nodes, starts, ends, keys = [], [], [], [], []
        for a, b in _blocks(np.array([len(data) for data in every])):
            # A line feed between the texts keeps their lines apart.
            data = byte_text.lower(np.frombuffer(b"\n".join(every[a:b]), np.uint8))
            begins = np.cumsum([0, *(len(text) + 1 for text in every[a:b])])
            start, end = line_bounds(data, min_bytes)
            row = np.searchsorted(begins, start, "right") - 1
            counts.append(np.bincount(row, minlength=b - a))
            nodes.append(byte_text.span_hashes(byte_text.prefix_sums(data), start, end))
            starts.append(start - begins[row])
            ends.append(end - begins[row])
            keys += [band_keys(signatures(data, start[i:j], end[i:j])).ravel() for i, j in _blocks(end - start)]
        join = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        nodes = join(nodes, np.uint64).view(np.int64)
        bands = pa.array(np.arange(len(nodes) + 1, dtype=np.int32) * BANDS)
        lines = pa.StructArray.from_arrays(
            [pa.array(nodes), pa.array(join(starts, np.int64).astype(np.int32)),
             pa.array(join(ends, np.int64).astype(np.int32)),
             pa.ListArray.from_arrays(bands, pa.array(join(keys, np.uint64).view(np.int64)))],
            ["node", "start", "end", "keys"])
        offsets = np.append(0, np.cumsum(join(counts, np.int64)))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), lines)

    return describe


def line_items(data: np.ndarray) -> np.ndarray:
    """The distinct shingles of a line, sorted."""
    return byte_text.distinct(shingles(byte_text.lower(data)))


def remove_similar_lines(docs: DataFrame, percent: int = 80, min_bytes: int = SHINGLE_BYTES) -> DataFrame:
    """Cut every line that nearly repeats an earlier one out of ``text``, and record what was cut.

    Lines are linked if 100 times their common shingles reach ``percent``
    times all their shingles, in any case of A to Z. Of each component the
    line of the smallest ``doc_id`` stays, then the first in its text; a null
    id comes last. Lines under ``min_bytes`` bytes, or too short for a shingle, stay. Rows that agree in
    both id and text count as one document and keep the same lines. Adds
    ``removed``, the cut spans as original byte offsets (start, end), each
    with its line feed. A null text stays null. The column replaces one of the
    same name. Lines with the same 64-bit hash count as equal.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    describe = F.arrow_udf(_describe(min_bytes), _LINES)
    lines = similarity.stored(docs.select(key.alias("doc"), F.explode(describe("text")).alias("line")).select("doc", "line.*"))
    place = F.struct("doc", "start", "end")
    distinct = lines.groupBy("node").agg(F.min(place).alias("first"), F.max(place).alias("last"),
                                         F.first("keys").alias("keys"))

    def texts(nodes: DataFrame) -> DataFrame:
        wanted = (lines.groupBy("node").agg(F.min(place).alias("first")).join(nodes, "node")
                  .groupBy("first.doc").agg(F.collect_list(F.struct("node", "first.start", "first.end")).alias("wanted")))
        found = docs.select(key.alias("doc"), F.col("text").cast("binary").alias("content")).join(wanted, "doc")
        return (found.select("content", F.explode("wanted").alias("line"))
                .select("line.node", F.expr("substring(content, line.start + 1, line.end - line.start)").alias("content")))

    members = distinct.select("node", F.lit(1).alias("size"), F.explode("keys").alias("key"))
    groups = similarity.group_similar(members, texts, line_items, percent, FAMILY)

    seen = (lines.groupBy("node").agg(F.min(place).alias("first"), F.max(place).alias("last"))
            .join(groups, "node", "left").filter("component is not null or first < last")
            .withColumn("component", F.coalesce("component", "node")))
    keepers = seen.groupBy("component").agg(F.min("first").alias("keeper"))
    rule = seen.select("node", "component").join(keepers, "component").select("node", "keeper")
    removed = (lines.select("node", "doc", "start", "end").join(rule, "node").filter(place != F.col("keeper"))
               .groupBy("doc").agg(F.array_sort(F.collect_set(
                   F.struct("start", (F.col("end") + 1).alias("end")))).alias("removed")))
    own = docs.drop("removed").withColumn("_doc", key)
    return own.join(removed.withColumnRenamed("doc", "_of"), F.col("_doc") == F.col("_of"), "left").drop("_doc", "_of").withColumns({
        "removed": F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>")),
        "text": F.when(F.col("removed").isNull(), F.col("text")).otherwise(
            without_spans(F.col("text").cast("binary"), F.col("removed")))})


def documents_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_similar_lines(docs).select(
        "doc_id", F.size("removed").cast("bigint").alias("n_removed"), "removed", "text")
