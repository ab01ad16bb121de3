"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in few bits.

A fingerprint is embedded by the number of set bits in each of its 32 segments
of two bits. The Manhattan distance of two embeddings is never more than the
number of differing bits, so all partners of a fingerprint lie within that
range. Writing each count in unary (00, 01, 11) keeps an embedding in 64 bits,
and the distance is again a number of differing bits.

The grid: the segments form eight blocks, and a distance of three or less
leaves at least five blocks untouched. Every choice of five blocks is a grid whose
cells hold the fingerprints with equal counts there, so all pairs in range
share a cell of one of the 56 grids. Pairs within a cell are tested on the
embedding's distance, then on the fingerprints themselves.

Cells that hold many fingerprints would give pairs without end. Their members
meet at places between them instead: two fingerprints three bits apart have a
place one bit from one and two from the other. All members within two bits of
a place that has a member within one bit are linked with that member.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import byte_text, similarity
from playstats.session import table_path

DISTANCE = 3
BLOCKS = 8
# Most fingerprints in a cell that are compared pair by pair.
CROWD = 64
_SEED = 42
_STEP = 1 << 16
_SIGNED = 1 << 63


def _signed(value: int) -> int:
    return (value & (2 * _SIGNED - 1) ^ _SIGNED) - _SIGNED


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of the runs of ``words`` words: a bit is set if more than half of their hashes have it."""
    found = np.frombuffer(text, np.uint8).tobytes().lower().split()
    if not found:
        return 0
    words = min(words, len(found))
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(found) - words + 1].tolist()
    joined, count = b" ".join(found), len(starts)
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], _SEED) for a, b in zip(starts, ends[words - 1:].tolist())])
    rows = np.frombuffer(hashes, np.uint8).reshape(count, 8)
    ones = sum(np.unpackbits(rows[k:k + _STEP], axis=1).sum(axis=0, dtype=np.int64) for k in range(0, count, _STEP))
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(text: Column, words: int = 3) -> Column:
    """The fingerprint of each text as a 64-bit number; zero for a null text or one without words."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(data.tobytes(), words) for data in byte_text.byte_arrays(texts)], pa.int64())

    return F.arrow_udf(compute, "bigint")(text)


def embedding(fingerprint: str) -> Column:
    """The set bits of each two-bit segment in unary."""
    low, high = _signed(0x5555555555555555), _signed(0xAAAAAAAAAAAAAAAA)
    return F.expr(f"(({fingerprint} | shiftrightunsigned({fingerprint}, 1)) & {low}L) "
                  f"| (({fingerprint} & shiftleft({fingerprint}, 1)) & {high}L)")


def _grids() -> list[int]:
    """For each choice of untouched blocks, the bits that lie in them."""
    width = 64 // BLOCKS
    return [_signed(sum(((1 << width) - 1) << width * block for block in kept))
            for kept in combinations(range(BLOCKS), BLOCKS - DISTANCE)]


def _flips(most: int) -> list[int]:
    """Every way to change up to ``most`` bits, none included."""
    return [_signed(sum(1 << bit for bit in bits)) for n in range(most + 1) for bits in combinations(range(64), n)]


def _meeting_places(crowded: DataFrame) -> DataFrame:
    """Links that connect all fingerprints (``node``) within range of each other, without forming pairs."""
    near, far = _flips(DISTANCE // 2), _flips(DISTANCE - DISTANCE // 2)

    def places(flips: list[int]) -> DataFrame:
        # The ways are a table of their own, sent once, since there are too many for an expression.
        ways = F.broadcast(crowded.sparkSession.createDataFrame([(flips,)], "flips array<bigint>"))
        return crowded.join(ways).select("node", F.explode(F.transform("flips", lambda f: F.col("node").bitwiseXOR(f))).alias("place"))

    hosts = places(near).groupBy("place").agg(F.min("node").alias("host"))
    # Merged, like the cells below: the planner takes both sides for as small as the fingerprints they stem from.
    return places(far).join(hosts.hint("merge"), "place").filter("node <> host").select(F.col("host").alias("a"), F.col("node").alias("b")).distinct()


def linked_fingerprints(nodes: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``a``, ``b``: links between the distinct 64-bit values ``node`` that connect exactly those within three bits.

    Two values in range are linked directly or, in crowded cells, through others in range.
    """
    grids = F.array(*[F.lit(mask) for mask in _grids()])
    cells = (nodes.withColumn("spot", embedding("node"))
             .select("node", "spot", F.posexplode(F.transform(grids, lambda mask: F.col("spot").bitwiseAND(mask))).alias("grid", "cell"))
             .select("node", "spot", F.xxhash64("grid", "cell").alias("cell")))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).filter("n > 1")
    # Each fingerprint has a row for every grid. The planner does not count these and might broadcast them all.
    members = similarity.stored(cells.join(shared.hint("merge"), "cell"))
    few = members.filter(F.col("n") <= crowd).select("cell", "node", "spot")
    pairs = few.alias("x").join(few.alias("y"), F.expr(
        f"x.cell = y.cell and x.node < y.node and bit_count(x.spot ^ y.spot) <= {DISTANCE} "
        f"and bit_count(x.node ^ y.node) <= {DISTANCE}")).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    crowded = similarity.stored(members.filter(F.col("n") > crowd).select("node").distinct())
    return pairs.union(_meeting_places(crowded)) if crowded.take(1) else pairs


def group_by_fingerprint(docs: DataFrame, words: int = 3, crowd: int = CROWD) -> DataFrame:
    """doc_id, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    Words are split at white space, with A to Z in lower case. Documents whose
    fingerprints differ in three bits or less are linked, and
    ``component_id`` is the smallest doc_id that links lead to, the
    document's own included. Null, empty and blank texts have the fingerprint
    zero and are linked like any other; a text with fewer words than a run
    counts as one run. Documents without an id are linked too, but have a
    null component only if no other member has an id. Repeated rows each
    keep a row. Other columns of ``docs`` are not read.
    """
    marked = similarity.stored(docs.select("doc_id", fingerprints(F.col("text"), words).alias("node")))
    nodes = similarity.stored(marked.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    groups = similarity.connected_components(linked_fingerprints(nodes.select("node"), crowd))
    placed = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "component").select("node", "component_id")
    return marked.join(named, "node").select(
        "doc_id", F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group_by_fingerprint(spark.read.parquet(table_path(data_dir, "documents")))
