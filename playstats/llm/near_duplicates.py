"""Near-duplicate documents: a Hamming join of short MinHash signatures, confirmed on whole shingle sets.

The signature of a document is a row of small symbols, the lowest bits of the
MinHashes of its word shingles; similar documents differ in few of them. It is
split into chunks. If two signatures differ in no more symbols than the
threshold, then by the pigeonhole principle some chunk has no more than its
share of the errors. Each chunk is therefore looked up once for every way to
leave that many symbols out, so every pair within the threshold shares a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstats.llm import byte_text, similarity
from playstats.session import table_path

CHUNKS = 8
CHUNK_SYMBOLS = 5
SYMBOL_BITS = 16
# Most symbols in which two signatures may differ and still be sure to share a key.
MAX_DISTANCE = 15
_CHUNK_ERRORS = MAX_DISTANCE // CHUNKS

_WORD = ~byte_text.SPACE
_STEP = 1 << 14
_RNG = np.random.default_rng(4)
_SYMBOL_FACTORS = _RNG.integers(0, 2**63, CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEPT = [kept for kept in combinations(range(CHUNK_SYMBOLS), CHUNK_SYMBOLS - _CHUNK_ERRORS)]
_FEATURES = "struct<node:binary,size:int,keys:array<bigint>>"


def shingle_set(data: np.ndarray, words: int) -> np.ndarray:
    """Distinct hashes of all runs of ``words`` words; of the whole sequence if there are fewer."""
    hashes = byte_text.word_hashes(byte_text.lower(data), _WORD)
    return byte_text.distinct(byte_text.window_hashes(hashes, min(words, len(hashes))) if len(hashes) else hashes)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low bits of the smallest value of each hash function over the shingles."""
    lowest = np.full(len(_SYMBOL_FACTORS), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), _STEP):
        part = shingles[start:start + _STEP, None] * _SYMBOL_FACTORS
        lowest = np.minimum(lowest, part.min(axis=0))
    return byte_text.mix(lowest) & np.uint64((1 << SYMBOL_BITS) - 1)


def lookup_keys(symbols: np.ndarray) -> np.ndarray:
    """One key for each chunk and each way to leave out the errors it may have."""
    chunks = symbols.reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = np.zeros((CHUNKS, len(_KEPT)), np.uint64)
    for way, kept in enumerate(_KEPT):
        for symbol in kept:
            keys[:, way] = (keys[:, way] << np.uint64(SYMBOL_BITS)) | chunks[:, symbol]
    places = np.arange(keys.size, dtype=np.uint64).reshape(keys.shape)
    return byte_text.mix(keys ^ byte_text.mix(places + np.uint64(1))).ravel()


def _node(shingles: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    return np.array([byte_text.mix(shingles ^ np.uint64(1)).sum(), byte_text.mix(shingles ^ np.uint64(2)).sum()],
                    ">u8").tobytes()


def _describe(words: int):
    def describe(texts: pa.Array) -> pa.Array:
        nodes, sizes, keys = [], [], []
        for data in byte_text.byte_arrays(texts):
            shingles = shingle_set(data, words)
            nodes.append(_node(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            keys.append(lookup_keys(signature(shingles)).view(np.int64) if len(shingles) else [])
        return pa.StructArray.from_arrays(
            [pa.array(nodes, pa.binary()), pa.array(sizes, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
            ["node", "size", "keys"])

    return describe


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Describe every document and group those with similar shingle sets.

    Words are split at white space, with A to Z in lower case. Two documents
    are linked if 100 times the shingles they share reach ``percent`` times
    the shingles they have together. The first result has a row per document:
    doc_id, text_hash, the node of its shingle set (null without words) and
    the set's size. The second has node and component for every set that is
    linked with a different one. Equal sets share a node from the start.
    """
    describe = F.arrow_udf(_describe(words), _FEATURES)
    described = similarity.stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), describe("text").alias("f"))
                                  .select("doc_id", "text_hash", "f.*"))
    distinct = described.filter("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("example"),
        F.first("size").alias("size"), F.first("keys").alias("keys"))
    distinct = similarity.stored(distinct)

    def texts(nodes: DataFrame) -> DataFrame:
        wanted = distinct.join(nodes, "node").select("node", "example.doc_id", "example.text_hash")
        found = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("hash")).join(
            wanted, F.col("hash").eqNullSafe(F.col("text_hash")) & F.col("id").eqNullSafe(F.col("doc_id")))
        return found.select("node", F.col("text").cast("binary").alias("content"))

    def items(data: np.ndarray) -> np.ndarray:
        return shingle_set(data, words)

    members = distinct.select("node", "size", F.explode("keys").alias("key"))
    return described.drop("keys"), similarity.group_similar(members, texts, items, percent)


def mark_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Only the document with that id is kept. A text without
    words is linked with nothing. A document without an id is kept only if
    its whole component has none.
    """
    described, groups = near_duplicate_groups(docs, words, percent)
    placed = described.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = (placed.filter("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return placed.join(smallest, "component", "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest doc_id, a null id coming last.

    Documents without words all stay. Columns are those of ``docs``.
    """
    described, groups = near_duplicate_groups(docs, words, percent)
    order = [F.col("doc_id").asc_nulls_last(), F.col("text_hash")]
    placed = described.filter("node is not null").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("component").orderBy(*order)))
    chosen = ranked.filter("rank = 1").select("doc_id", "text_hash", F.lit(True).alias("chosen"))
    wordless = described.filter("node is null").select("doc_id", "text_hash", F.lit(False).alias("chosen")).distinct()
    keep = chosen.union(wordless).select(F.struct("*").alias("_keep"))
    rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    found = rows.join(keep, F.col("_id").eqNullSafe(F.col("_keep.doc_id")) & (F.col("_hash") == F.col("_keep.text_hash")))
    copy = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy(F.lit(0)))
    return found.withColumn("_copy", copy).filter("_copy = 1 or not _keep.chosen").select("_row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return mark_near_duplicates(docs, words=2)
