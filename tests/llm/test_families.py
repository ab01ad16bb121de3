"""Families of edited copies, whose members may be linked with each other but not with the text they stem from."""

import random

from playstats.llm.near_duplicates import mark_near_duplicates


def _pairs(text: str) -> set:
    words = text.split()
    return set(zip(words, words[1:]))


def _smallest_reachable(texts: list[str]) -> list[int]:
    sets = [_pairs(text) for text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_links_between_members_that_are_not_similar_to_their_origin(spark):
    # Made-up words: copies of one text with 2 to 16 words replaced, and second copies of some of those.
    rng = random.Random(5)
    words = [f"w{rng.randrange(60)}" for _ in range(120)]
    edit = lambda base, n: [f"x{rng.randrange(40)}" if i in places else w for places in [set(rng.sample(range(120), n))]
                            for i, w in enumerate(base)]
    copies = [edit(words, rng.randrange(2, 17)) for _ in range(90)]
    texts = [" ".join(c) for c in [words, *copies, *(edit(c, rng.randrange(1, 8)) for c in copies[:40])]]
    found = mark_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=2)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == _smallest_reachable(texts)
    assert 3 < len(set(_smallest_reachable(texts))) < 90
