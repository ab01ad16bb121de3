"""A trie of conversations: which openings are shared, and what sharing them would save.

A conversation is a sequence of turns, and each turn is known by a digest, so
sorting the sequences brings equal openings together. How many turns each
sequence has in common with the one before it (its LCP) then tells where an
opening begins and ends: its members lie between the nearest smaller values to
the left and right. A sparse table gives the minimum of any stretch of LCPs,
and each opening finds both ends on its own by binary search.

The sorted sequences are cut into parts that are searched in parallel. An
opening that goes on in the next part gets its figures from both, which only
takes a sum, since each node and leaf counts in the part where it first appears.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm import byte_text
from playstats.llm.similarity import stored

_DIGEST = 16
# Conversation ids are joined in stretches of this many before they are hashed one after the other.
_IDS = 1 << 16
_SEQUENCE = "struct<turns:binary,sizes:array<bigint>,a:bigint,b:bigint>"
_NODES = ("a bigint, b bigint, parent_a bigint, parent_b bigint, depth bigint, conv_id bigint, parent_conv_id bigint, "
          "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, goes_on boolean")


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation from rows of conv_id, turn, role and text: conv_id and ``turns``.

    Turns are ordered by number, a null one first, and then by role and text.
    A null role or text becomes empty. Rows without a conv_id belong to no
    conversation and are left out.
    """
    turn = F.struct(F.col("turn").isNotNull(), "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (rows.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


def _prefix_keys(lanes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128-bit hashes of all openings of some sequences, which start at the given rows of ``lanes``.

    Turns are weighted by their depth, so a running sum holds each opening of a sequence.
    """
    depth = np.arange(len(lanes)) - np.repeat(starts, np.diff(starts, append=len(lanes)))
    factors = byte_text.mix(depth.astype(np.uint64)[:, None] * np.uint64(2) + np.array([3, 1 << 40], np.uint64)) | np.uint64(1)
    sums = np.cumsum(lanes * factors, axis=0)
    before = np.where(starts[:, None] > 0, sums[starts - 1], np.uint64(0)) if len(lanes) else np.zeros((len(starts), 2), np.uint64)
    return byte_text.mix(sums - np.repeat(before, np.diff(starts, append=len(lanes)), axis=0)).view(np.int64)


def _lanes(turns: bytes) -> np.ndarray:
    return np.frombuffer(turns, np.uint64).reshape(-1, 2)


def _sequences(conversations: pa.Array) -> pa.Array:
    """The digests of each conversation's turns, the bytes in their texts, and the key of the whole."""
    turns, sizes, keys = [], [], []
    for conversation in conversations.to_pylist():
        digests, lengths = [], []
        for turn in conversation or []:
            role, text = ((turn[part] or "").encode() for part in ("role", "text"))
            digests.append(xxhash.xxh3_128_digest(b"%d %b%b" % (len(role), role, text)))
            lengths.append(len(text))
        turns.append(b"".join(digests))
        sizes.append(lengths)
        keys.append(_prefix_keys(_lanes(turns[-1]), np.zeros(1, np.int64))[-1].tolist() if digests else [0, 0])
    return pa.StructArray.from_arrays(
        [pa.array(turns, pa.binary()), pa.array(sizes, pa.list_(pa.int64())),
         pa.array([a for a, _ in keys], pa.int64()), pa.array([b for _, b in keys], pa.int64())],
        ["turns", "sizes", "a", "b"])


class _RangeMinimum:
    """The smallest of any stretch of values, and how far the values stay at a level or above."""

    def __init__(self, values: np.ndarray):
        self.tables = [values]
        while 2 << (len(self.tables) - 1) <= len(values):
            last, half = self.tables[-1], 1 << (len(self.tables) - 1)
            self.tables.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        found = np.zeros(len(start), np.int64)
        level = np.frexp((stop - start).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.tables[k][start[at]], self.tables[k][stop[at] - (1 << k)])
        return found

    def right_end(self, start: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The first place from ``start`` on whose value is below ``floor``, or the end."""
        place = start.copy()
        for k in range(len(self.tables) - 1, -1, -1):
            table = self.tables[k]
            fits = place < len(table)
            place[fits] += (table[place[fits]] >= floor[fits]).astype(np.int64) << k
        return place

    def left_end(self, stop: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """The first place from which on all values before ``stop`` reach ``floor``."""
        place = stop.copy()
        for k in range(len(self.tables) - 1, -1, -1):
            table, before = self.tables[k], place - (1 << k)
            fits = before >= 0
            place[fits] -= (table[before[fits]] >= floor[fits]).astype(np.int64) << k
        return place


def _common_turns(lanes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many turns each sequence shares with the one before it; -1 for the first."""
    common = np.minimum(lengths, np.append(0, lengths[:-1]))
    row = np.repeat(np.arange(len(lengths)), common)
    depth = np.arange(common.sum()) - np.repeat(np.cumsum(common) - common, common)
    other = (lanes[starts[row] + depth] != lanes[starts[row - 1] + depth]).any(axis=1)
    np.minimum.at(common, row[other], depth[other])
    common[0] = -1
    return common


def _nodes_of_part(_key: tuple, part: pa.Table) -> pa.Table:
    """Every opening of a part's sequences, with the figures that the part adds to it.

    The last sequence of the part before comes along, with no conversations.
    """
    turns = part["turns"].to_pylist()
    order = np.array(sorted(range(len(turns)), key=turns.__getitem__), np.int64)
    part = part.take(pa.array(order))
    lanes = _lanes(b"".join(turns[i] for i in order))
    lengths = np.array([len(turns[i]) // _DIGEST for i in order], np.int64)
    starts = np.cumsum(lengths) - lengths
    common = _common_turns(lanes, starts, lengths)
    sizes = np.concatenate([np.zeros(0, np.int64), *(chunk.flatten().to_numpy() for chunk in part["sizes"].chunks)])
    up_to = np.append(0, np.cumsum(sizes))
    extends = common == np.append(-2, lengths[:-1])

    # From here on without the sequence of the part before.
    own = np.flatnonzero(part["n"].to_numpy() > 0)
    convs, smallest = part["n"].to_numpy()[own], part["conv_id"].fill_null(0).to_numpy()[own]
    keys = np.concatenate((np.zeros((1, 2), np.int64), _prefix_keys(lanes, starts)))
    starts, lengths, common, extends = starts[own], lengths[own], common[own], extends[own]
    tokens = up_to[starts + lengths] - up_to[starts]
    shared = _RangeMinimum(common)

    # A node belongs to the first sequence that has it; the part's first sequence has all of its openings.
    shallowest = common + 1
    shallowest[0] = 0
    count = lengths + 1 - shallowest
    first = np.cumsum(count) - count
    row = np.repeat(np.arange(len(own)), count)
    depth = np.arange(count.sum()) - first[row] + shallowest[row]
    left = np.maximum(shared.left_end(row + 1, depth) - 1, 0)
    right = shared.right_end(row + 1, depth)
    above = np.maximum(shared.left_end(row + 1, depth - 1) - 1, 0)
    parent = np.where(depth > 0, first[above] + depth - 1 - shallowest[above], 0)

    total = lambda values: np.append(0, np.cumsum(values))
    between = lambda sums: sums[right] - sums[left + 1]
    members = total(convs)
    n_convs = members[right] - members[left]
    before = up_to[starts[row] + np.maximum(depth - 1, 0)] - up_to[starts[row]]
    weighted = total(convs * tokens)
    fresh = tokens - (up_to[starts + np.maximum(common, 0)] - up_to[starts])
    held = np.maximum(depth - 1, common[row]).clip(0)
    own_fresh = tokens[row] - (up_to[starts[row] + held] - up_to[starts[row]])
    saved = weighted[right] - weighted[left] - n_convs * before - own_fresh - between(total(fresh))
    leaves = right - left - between(total(extends)) - (extends[row] & (common[row] >= depth))
    children = np.bincount(parent[(depth > 0) & (depth > common[row])], minlength=len(row))
    conv_id = _RangeMinimum(smallest).least(left, right)
    key = keys[np.where(depth > 0, starts[row] + depth, 0)]
    return pa.table({
        "a": key[:, 0], "b": key[:, 1], "parent_a": key[parent, 0], "parent_b": key[parent, 1], "depth": depth,
        "conv_id": conv_id, "parent_conv_id": pa.array(conv_id[parent], mask=depth == 0), "n_convs": n_convs,
        "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "goes_on": (left == 0) & (depth <= common[0]) | (right == len(own))})


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 digest per key over its stretches of ids, which come sorted."""
    key, digest, done = None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if (row["a"], row["b"]) != key:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (row["a"], row["b"]), hashlib.sha256(row["ids"].encode())
            else:
                digest.update(b"," + row["ids"].encode())
        yield _digests(done)
        done = []
    if key:
        yield _digests([(*key, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct opening of the conversations, the empty one (the root) included.

    ``conversations`` has conv_id and ``turns``, an array of role and text. A
    conversation is a member of all its openings. Columns: the smallest member
    (conv_id), depth, the smallest member of the opening one turn shorter
    (parent_conv_id), members (n_convs), openings one turn longer
    (n_children), openings in the subtree that no conversation continues
    (n_leaves), ``saved_tokens``, the bytes of text that need not be read
    again if each opening in the subtree is read once, and ``ends_sha256``, a
    hash of the ids of conversations that end here.

    A null role or text counts as empty, null turns as none. A null conv_id
    takes no part. An id that repeats counts once for each of its rows. No
    conversations give no rows, not even the root. Turns with the same 128-bit
    digest count as equal. A task holds one part's digests, not its texts.
    """
    known = stored(conversations.filter("conv_id is not null")
                   .select("conv_id", F.arrow_udf(_sequences, _SEQUENCE)("turns").alias("s")).select("conv_id", "s.*"))
    distinct = known.groupBy("turns").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.first("sizes").alias("sizes"))
    parts = stored(distinct.repartitionByRange("turns").withColumn("part", F.spark_partition_id()))
    # One row for each part.
    ends = parts.groupBy("part").agg(F.max_by(F.struct("turns", "sizes"), "turns").alias("last"))
    following = F.lead("part").over(Window.orderBy("part"))
    before = ends.withColumn("part", following).filter("part is not null").select(
        "last.turns", F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("bigint").alias("conv_id"), "last.sizes", "part")
    found = stored(parts.union(before).groupBy("part").applyInArrow(_nodes_of_part, _NODES))

    totals = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = found.filter("goes_on").groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"),
        F.min("parent_conv_id").alias("parent_conv_id"), *totals)
    shared = stored(shared)
    nodes = found.filter("not goes_on").select(*shared.columns).union(shared)
    # Of an opening that goes on in another part, only the shared rows know the smallest member.
    known_parents = shared.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("depth").alias("_above"),
                                  F.col("conv_id").alias("_conv_id"))
    nodes = nodes.join(known_parents, ["parent_a", "parent_b"], "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("_conv_id", "parent_conv_id")))

    ids = (known.groupBy("a", "b", F.expr(f"floor(conv_id / {_IDS})").alias("stretch"))
           .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    ends = (ids.repartition("a", "b").sortWithinPartitions("a", "b", "stretch").select("a", "b", "ids")
            .mapInArrow(_hash_ids, "a bigint, b bigint, ends_sha256 string"))
    return nodes.join(ends, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
