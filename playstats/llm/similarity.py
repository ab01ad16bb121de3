"""Grouping of similar sets: candidate pairs from shared keys, exact checks, connected components.

``node`` identifies a distinct set throughout. Sets that share a key are
candidates. Comparing all members of a key with each other would cost the
square of its size, so each key first compares its members with one hub: the
member that shares the most keys with others, which in a family of edited
copies is the text they all stem from.

Members of a hub that are then still in different groups may yet be linked
with each other. Each is described by its differences from the hub. At least
one of two such members is not similar to the hub, so they can only be similar
to each other if they have differences in common, and enough of them that one
must be among the first few of each in a fixed order (a prefix filter). The
order puts differences that few members have first, so that few members meet.
Members are joined on those, and bitmaps of the sets tell most pairs apart
within the join. Neither filter loses a link.

Hubs with a limited number of members need no join: one task compares the bitmaps of
each such family directly and returns only the links that connect its groups.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm import byte_text
from playstats.session import fresh_dir

_BITMAP = 16  # numbers of 64 bits
# Most bytes of text that a family may have to be compared in one task.
_FAMILY_BYTES = 1 << 26
_DIFFERENCES = "struct<size:int,n_short:int,n_long:int,bitmap:array<bigint>,items:array<bigint>>"


def stored(df: DataFrame) -> DataFrame:
    """The rows as a Parquet table in the session's shared folder, so that later steps start from there."""
    path = fresh_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each pass hangs all neighbours of a node on the smallest among them, first
    the larger neighbours, then the rest. The passes end when every node hangs
    on the smallest of its component, after about the logarithm of the
    longest chain.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("root"))
        rest = larger.join(lowest, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(lowest.select("a", F.col("root").alias("b")).union(rest).filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def similar(items: Callable[[np.ndarray], np.ndarray], percent: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Whether 100 times the intersection reaches ``percent`` times the union of the items of two texts."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        # A hub's text comes many times in a row.
        recent = lru_cache(maxsize=16)(lambda text: items(np.frombuffer(text, np.uint8)))
        found = []
        for a, b in zip(left.to_pylist(), right.to_pylist()):
            both = np.sort(np.concatenate((recent(a), recent(b))))
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            found.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(found, pa.bool_())

    return compare


def differences(items: Callable[[np.ndarray], np.ndarray], percent: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Where each text's set has more or less than its hub's, how many of these items to join on, and a bitmap of the set.

    With ``missing`` and ``new`` differences, a text shares more than
    (100 missing + percent new) / (100 + percent) of them with every similar
    text that is itself not similar to the hub. So, in any order that is the
    same for all texts of the hub, one of the first ``n_short`` items is common
    to both. A text that is not similar to the hub may also be linked with one
    that is; it shares fewer items then, and needs its first ``n_long``.
    """
    total = 100 + percent

    def describe(hubs: pa.Array, texts: pa.Array) -> pa.Array:
        recent = lru_cache(maxsize=16)(lambda text: items(np.frombuffer(text, np.uint8)))
        found = []
        for base, text in zip(hubs.to_pylist(), texts.to_pylist()):
            hub, own = recent(base), items(np.frombuffer(text, np.uint8))
            new, missing = own[~byte_text.is_in(own, hub)], hub[~byte_text.is_in(hub, own)]
            both = np.concatenate((new, missing))
            lack = percent * (len(own) + len(hub)) - total * (len(own) - len(new))
            short = len(both) - (100 * len(missing) + percent * len(new)) // total
            far = len(both) + 1 - max(-(-lack // 100), 1) if lack > 0 else 0
            found.append({"size": len(own), "n_short": short, "n_long": max(short, far), "bitmap": parity_bitmap(own),
                          "items": both.view(np.int64)})
        kind = pa.struct([("size", pa.int32()), ("n_short", pa.int32()), ("n_long", pa.int32()),
                          ("bitmap", pa.list_(pa.int64())), ("items", pa.list_(pa.int64()))])
        return pa.array(found, kind)

    return describe


def parity_bitmap(values: np.ndarray) -> np.ndarray:
    """Whether each bit is hit by an odd number of the values. Two sets differ in at least as many items as bits."""
    hits = np.bincount((byte_text.mix(values) % np.uint64(64 * _BITMAP)).astype(np.int64), minlength=64 * _BITMAP)
    return np.packbits(hits % 2 == 1).view(np.int64)


def _with_texts(pairs: DataFrame, texts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The pairs ``a``, ``b`` with their texts ``left`` and ``right``."""
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))).distinct()
    known = stored(texts(nodes))
    left = known.select(F.col("node").alias("a"), F.col("content").alias("left"))
    right = known.select(F.col("node").alias("b"), F.col("content").alias("right"))
    return pairs.join(left, "a").join(right, "b")


def _confirmed(pairs: DataFrame, texts: Callable[[DataFrame], DataFrame],
               items: Callable[[np.ndarray], np.ndarray], percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose whole sets are similar enough."""
    check = F.arrow_udf(similar(items, percent), "boolean")
    return stored(_with_texts(stored(pairs.distinct()), texts).filter(check("left", "right")).select("a", "b"))


def _candidates_across(apart: DataFrame, texts: Callable[[DataFrame], DataFrame],
                       items: Callable[[np.ndarray], np.ndarray], percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a hub's members in different groups that share enough differences from it.

    ``apart`` has ``hub``, ``node``, its ``component`` and whether it is ``near`` the hub, that is, in its group.
    """
    describe = F.arrow_udf(differences(items, percent), _DIFFERENCES)
    known = _with_texts(apart.select(F.col("hub").alias("a"), F.col("node").alias("b"), "component", "near"), texts)
    described = stored(known.select(F.col("a").alias("hub"), F.col("b").alias("node"), "component", "near",
                                    describe("left", "right").alias("d")).select("hub", "node", "component", "near", "d.*"))
    # Items that no other member has cannot meet any, but they come first in the order and take up places.
    items_of = described.select("hub", "node", F.size("items").alias("n_items"), F.explode("items").alias("item"))
    common = items_of.groupBy("hub", "item").agg(F.count("*").alias("members")).filter("members > 1")
    member = Window.partitionBy("hub", "node")
    placed = items_of.join(common, ["hub", "item"]).select(
        "hub", "node", "item", (F.col("n_items") - F.count("*").over(member)
                                + F.row_number().over(member.orderBy("members", "item"))).alias("place"))
    bits = [F.col("bitmap")[k].alias(f"bits_{k}") for k in range(_BITMAP)]
    entries = stored(placed.join(described.drop("items"), ["hub", "node"]).filter("place <= n_long")
                     .select("hub", "node", "component", "near", "size", "item", F.expr("place <= n_short").alias("short"), *bits))
    x, y = entries.filter("short").alias("x"), entries.filter("not near").alias("y")
    met = F.expr("x.hub = y.hub and x.item = y.item and x.component <> y.component "
                 "and (x.near or (y.short and x.node < y.node))")
    differing = " + ".join(f"bit_count(x.bits_{k} ^ y.bits_{k})" for k in range(_BITMAP))
    enough = F.expr(f"{100 + percent} * ({differing}) <= {100 - percent} * (x.size + y.size)")
    return x.join(y, met & enough).select(F.expr("least(x.node, y.node)").alias("a"),
                                          F.expr("greatest(x.node, y.node)").alias("b"))


def compare_family(items: Callable[[np.ndarray], np.ndarray], percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links ``a``, ``b`` that join the components of a family (node, component, content) wherever two sets are similar."""

    def compare(family: pa.Table) -> pa.Table:
        sets = [items(np.frombuffer(text, np.uint8)) for text in family["content"].to_pylist()]
        order = np.argsort([len(s) for s in sets], kind="stable")
        sets = [sets[i] for i in order]
        nodes = family["node"].to_numpy()[order]
        group = np.unique(family["component"].to_numpy(), return_inverse=True)[1][order]
        sizes = np.array([len(s) for s in sets])
        bitmaps = np.array([parity_bitmap(s) for s in sets]).view(np.uint64)
        largest = np.searchsorted(sizes, 100 * sizes // percent, "right")
        links = []
        for i, stop in enumerate(largest):
            others = i + 1 + np.flatnonzero(group[i + 1:stop] != group[i])
            differing = np.bitwise_count(bitmaps[others] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
            for j in others[(100 + percent) * differing <= (100 - percent) * (sizes[i] + sizes[others])]:
                if group[i] == group[j]:
                    continue
                shared = int(np.count_nonzero(byte_text.is_in(sets[i], sets[j])))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    links.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found.min(axis=1, initial=2**63 - 1), "b": found.max(axis=1, initial=-2**63)})

    return compare


def _split_families(apart: DataFrame, texts: Callable[[DataFrame], DataFrame], items: Callable[[np.ndarray], np.ndarray],
                    percent: int, most: int) -> tuple[DataFrame, DataFrame]:
    """The links within families of up to ``most`` members, and the members of larger ones."""
    contents = texts(apart.select("node").distinct())
    known = stored(apart.select("hub", "node", "component").join(contents, "node"))
    sizes = known.groupBy("hub").agg(F.count("*").alias("n"), F.sum(F.octet_length("content")).alias("bytes"))
    small = sizes.filter((F.col("n") <= most) & (F.col("bytes") <= _FAMILY_BYTES)).select("hub")
    links = (known.join(small, "hub").groupBy("hub")
             .applyInArrow(compare_family(items, percent), "a bigint, b bigint"))
    return stored(links), stored(apart.join(small, "hub", "left_anti"))


def group_similar(members: DataFrame, texts: Callable[[DataFrame], DataFrame],
                  items: Callable[[np.ndarray], np.ndarray], percent: int, family: int = 0) -> DataFrame:
    """``node`` and ``component`` of all sets that have a similar one.

    ``members`` has one row per ``key`` and ``node``, with the set's ``size``.
    ``texts`` gives the bytes (``node``, ``content``) behind the nodes it is
    asked for, and ``items`` makes them the set, distinct and sorted. Families of
    up to ``family`` members are compared in one task each; nodes must be numbers then.
    """
    together = F.count("*").over(Window.partitionBy("key"))
    shared = stored(members.withColumn("n", together).filter("n > 1"))
    near_size = F.expr(f"100 * least(size, hub_size) >= {percent} * greatest(size, hub_size)")

    weights = shared.groupBy("node").agg(F.sum("n").alias("weight"))
    central = F.max_by(F.struct("node", "size"), F.struct("weight", "node"))
    hubs = (shared.join(weights, "node").groupBy("key").agg(central.alias("hub"))
            .select("key", F.col("hub.node").alias("hub"), F.col("hub.size").alias("hub_size")))
    pairs = (shared.join(hubs, "key").filter((F.col("node") != F.col("hub")) & near_size)
             .select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")))
    links = _confirmed(pairs, texts, items, percent)
    groups = connected_components(links)

    placed = (shared.filter("n > 2").join(hubs, "key").select("hub", "node").distinct().join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    own = F.max(F.when(F.col("hub") == F.col("node"), F.col("component"))).alias("own")
    split = placed.groupBy("hub").agg(own, F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    apart = stored(placed.join(split, "hub").filter("node <> hub")
                   .select("hub", "node", "component", (F.col("component") == F.col("own")).alias("near")))
    further = []
    if family and apart.take(1):
        within, apart = _split_families(apart, texts, items, percent, family)
        further.append(within)
    if not family or apart.take(1):
        further.append(_confirmed(_candidates_across(apart, texts, items, percent), texts, items, percent))
    more = [found for found in further if found.take(1)]
    return connected_components(reduce(DataFrame.union, more, links)) if more else groups
