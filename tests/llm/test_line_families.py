"""Lines that nearly repeat each other, against a comparison of every pair."""

import random

import pytest

from playstats.llm import fuzzy_lines


def shingles(line):
    data = line.encode()
    return {data[i:i + 8] for i in range(len(data) - 7)}


def earliest_of_each_component(lines):
    sets, group = [shingles(line) for line in lines], list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [i for i, g in enumerate(group) if i == g]


@pytest.mark.parametrize("family", [1 << 13, 0])
def test_one_line_of_each_component_stays(spark, monkeypatch, family):
    """Made-up lines: a large family around one origin, chains of edits, and lines on their own."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    edit = lambda words, n: [word() if i in places else w for places in [set(rng.sample(range(len(words)), n))]
                             for i, w in enumerate(words)]
    origin = [word() for _ in range(60)]
    chain = [[word() for _ in range(50)]]
    for _ in range(20):
        chain.append(edit(chain[-1], 2))
    copies = [edit(origin, rng.randrange(1, 12)) for _ in range(150)]
    family_lines = [origin, *copies, *(edit(copy, rng.randrange(1, 4)) for copy in copies[:60]), *chain]
    lines = [" ".join(words) for words in family_lines] + [" ".join(word() for _ in range(20)) for _ in range(30)]
    monkeypatch.setattr(fuzzy_lines, "FAMILY", family)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    kept = [r.doc_id for r in fuzzy_lines.remove_similar_lines(docs).orderBy("doc_id").collect() if r.text]
    assert kept == earliest_of_each_component(lines)
    assert 40 < len(kept) < 200
