"""Openings of conversations against a plain count over every prefix."""

import collections
import hashlib

from pyspark.sql import functions as F

from playstats.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    rows, leaves, saved = [], {}, {}
    for opening in sorted(members, key=len, reverse=True):
        ids = sorted(i for i, n in members[opening] if n == len(opening))
        own = (len(members[opening]) - 1) * len(opening[-1][1].encode()) if opening else 0
        leaves[opening] = sum(leaves[c] for c in children[opening]) or 1
        saved[opening] = own + sum(saved[c] for c in children[opening])
        rows.append((min(members[opening])[0], len(opening), min(members[opening[:-1]])[0] if opening else None,
                     len(members[opening]), len(children[opening]), leaves[opening], saved[opening],
                     hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()))
    return sorted(rows, key=repr)


def trie_of(spark, conversations):
    rows = spark.createDataFrame(conversations, "conv_id bigint, turns array<struct<role:string,text:string>>")
    # A column whose name the operator might use itself.
    found = prefix_trie.prefix_trie(rows.withColumn("depth", F.lit("mine")))
    assert found.columns == COLUMNS
    return sorted(map(tuple, found.collect()), key=repr)


def made_up_conversations():
    """Made-up chats: a popular first turn, chains that extend each other, repeats, empty and one of 3,000 turns."""
    hello, long = ("user", "hello"), tuple(("user", f"step {i % 7}") for i in range(3000))
    chats = [(), (), (hello,), (hello, ("assistant", "été")), (("user", ""),), (("", "hello"),), long, long[:2999]]
    chats += [(hello, ("assistant", str(i % 13)), ("user", str(i % 5)))[:1 + i % 3] for i in range(200)]
    chats += [(("user", str(i)),) * (i % 4) for i in range(60)]
    return [(7 * i - 100, chat) for i, chat in enumerate(chats)]


def test_openings_match_a_plain_count(spark):
    chats = made_up_conversations()
    assert trie_of(spark, chats) == plain_trie(chats)


def test_parts_do_not_change_the_result(spark):
    """With about as many parts as sequences, most openings go on in other parts."""
    chats = [chat for chat in made_up_conversations() if len(chat[1]) < 100]
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert trie_of(spark, chats) == plain_trie(chats)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_no_conversations_and_only_silent_ones(spark):
    assert trie_of(spark, []) == []
    assert trie_of(spark, [(3, ()), (None, (("user", "x"),)), (1, None)]) == plain_trie([(3, ()), (1, ())])


def test_turns_are_ordered_with_nulls_first(spark):
    rows = spark.createDataFrame(
        [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (1, 1, "user", None), (None, 1, "user", "x")],
        "conv_id bigint, turn bigint, role string, text string").withColumn("turns", F.lit("mine"))
    (only,) = prefix_trie.gather_turns(rows).collect()
    assert only.conv_id == 1
    assert [tuple(turn) for turn in only.turns] == [("", "a"), ("user", ""), ("user", ""), ("user", "c")]
