"""Each corpus operator against a plain restatement of what it does, on small rows with odd cases."""

import base64
import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_rows import LONG, PROSE, mine

from playstats.llm import (decontamination, fuzzy_lines, language_id, line_hashing, near_duplicates, piece_sampling,
                           quality_classifier, quality_rules, suffix_index, url_filters)


def by_id(df, column="doc_id"):
    return {row[column]: row for row in df.collect() if row[column] is not None}


# URL filters

URLS = [
    None, "", "no scheme", "http://", "http://example.com", "http://example.com/", "HTTP://WWW.Example.COM/en/x?q#f",
    "http://example.com/en/a", "http://a.example.com/en/a", "http://badexample.com/en/a", "x://y.net/es/1", "x://net/fr/",
    "x://y.net/es", "x://y.org/en/://b.com/en/", "http://a.com?x=/en/", "http://www.example.com/en/", "x://.net/es/",
    "http://y.net/es/" + "a/" * 3000, "http://y.net/es/1", "http://y.net/es/1",
]
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es", "block"), ("net", None, "allow"), (None, "/", "block"), ("y.org", "", "block"), ("y.org", "", "allow")]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0].lower()
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = [(len(h + (p or "")), len(h), h + (p or ""), v) for h, p, v in RULES
            if h and (host == h or host.endswith("." + h)) and path.startswith(p or "")]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def test_urls_get_the_longest_rule(spark):
    urls = spark.createDataFrame(list(enumerate(URLS)), "id int, url string").withColumn("hash", F.lit("mine"))
    found = url_filters.judge_urls(urls, spark.createDataFrame(RULES, "host string, path string, verdict string"))
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {i: plain_verdict(url) for i, url in enumerate(URLS)}
    assert {r.hash for r in found.collect()} == {"mine"}


# SentencePiece

def test_pieces_decode_to_the_text_and_repeat(odd_docs, no_docs):
    model = piece_sampling.default_model()
    coded = piece_sampling.encode_documents(odd_docs, model).withColumn("back", piece_sampling.decode(F.col("piece_ids"), model))
    rows = coded.collect()
    assert all(r.back == r.text for r in rows) and mine(coded)
    again = piece_sampling.encode_documents(odd_docs.repartition(5), model).collect()
    assert sorted(map(repr, (r.piece_ids for r in again))) == sorted(map(repr, (r.piece_ids for r in rows)))
    assert piece_sampling.encode_documents(no_docs, model).count() == 0


def test_long_stretches_without_blanks_are_drawn_whole(spark):
    """Pieces may lie across any place of a long stretch, and each place is drawn as in a short one."""
    model = piece_sampling.default_model()
    lengths = np.array([len(piece) for piece in piece_sampling.vocabulary(model).bytes_of])
    docs = spark.createDataFrame([(i, "ing" * 100 + "東京都" * 300) for i in range(400)], "doc_id bigint, text string")
    ends = [np.cumsum(lengths[r.piece_ids]) for r in piece_sampling.encode_documents(docs, model).collect()]
    assert all(end[-1] == 1 + 300 + 2700 for end in ends)
    whole = np.array([[place in end for place in range(1, 300)] for end in map(set, ends)])
    assert (whole.mean(axis=0) < 1).all()
    assert abs(whole[:, 15:150].mean() - whole[:, 150:285].mean()) < 0.02


def test_checked_pieces_are_those_of_encoding(odd_docs, no_docs):
    model = piece_sampling.default_model()
    coded = piece_sampling.encode_documents(odd_docs, model).select("doc_id", "piece_ids").collect()
    checked = odd_docs.select("doc_id", piece_sampling.encode_checked(F.col("text"), F.col("doc_id"), model).alias("c"))
    rows = checked.select("doc_id", "c.piece_ids", "c.lossless").collect()
    assert sorted(map(repr, ((r.doc_id, r.piece_ids) for r in rows))) == sorted(map(repr, ((r.doc_id, r.piece_ids) for r in coded)))
    assert all(r.lossless for r in rows)
    assert no_docs.select(piece_sampling.encode_checked(F.col("text"), F.col("doc_id"), model)).count() == 0


def test_each_text_is_sampled_once(odd_docs, capfd):
    model = piece_sampling.default_model()
    coded = piece_sampling.encode_documents(odd_docs, model)
    coded.withColumn("back", piece_sampling.decode(F.col("piece_ids"), model)).explain("extended")
    optimised = capfd.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimised.count("sample(text") == 1


def test_segmentations_are_drawn_by_weight(spark):
    model = piece_sampling.default_model()
    words = spark.range(20_000).select("id", F.lit("there").alias("text"))
    drawn = words.select(piece_sampling.encode(F.col("text"), F.col("id"), model).alias("p")).groupBy("p").count().collect()
    vocab = piece_sampling.vocabulary(model)
    weight = {bytes_: 1 / (2 - score) for bytes_, score in _scores(model)}

    def ways(rest):
        if not rest:
            yield (), 1.0
        for end in range(1, len(rest) + 1):
            if rest[:end] in weight:
                for tail, w in ways(rest[end:]):
                    yield (rest[:end], *tail), w * weight[rest[:end]]

    expected = {way: max(w, 0) for way, w in ways(b" there")}
    total = sum(expected.values())
    got = {tuple(vocab.bytes_of[i] for i in row.p): row["count"] / 20_000 for row in drawn}
    for way, w in expected.items():
        assert abs(got.get(way, 0) - w / total) < 0.02


def _scores(model):
    import sentencepiece
    m = sentencepiece.SentencePieceProcessor(model_file=model)
    for i in range(m.get_piece_size()):
        if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or "▁" in m.id_to_piece(i)[1:]):
            yield m.id_to_piece(i).replace("▁", " ").encode(), m.get_score(i)


# Repeated strings

def test_repeated_strings_equal_a_plain_scan(odd_docs, no_docs):
    docs = odd_docs.filter("doc_id is null or doc_id <> 8")
    cut = suffix_index.remove_repeated_strings(docs, length=120)
    rows = cut.collect()
    texts = [(r.text or "").encode() for r in docs.collect()]
    seen = collections.Counter(t[i:i + 120] for t in texts for i in range(len(t) - 119))
    wanted = []
    for t in texts:
        gone = {p for i in range(len(t) - 119) if seen[t[i:i + 120]] > 1 for p in range(i, i + 120)}
        wanted.append(bytes(b for p, b in enumerate(t) if p not in gone))
    assert sorted(bytes(r.kept) for r in rows) == sorted(wanted) and mine(cut)
    assert sum(s.end - s.start for r in rows for s in r.removed) == sum(map(len, texts)) - sum(map(len, wanted))
    assert suffix_index.remove_repeated_strings(no_docs).count() == 0


# Lines

def test_repeated_lines_keep_the_earliest(odd_docs, no_docs):
    cut = line_hashing.remove_repeated_units(odd_docs, "line", 100)
    rows = by_id(cut)
    assert rows[1].text == " ".join(PROSE) and rows[2].text == "" and rows[4].text is None
    assert rows[10].text == odd_docs.filter("doc_id = 10").first().text.split("\n")[0] + "\n"
    assert rows[8].text == LONG and mine(cut) and len(cut.collect()) == odd_docs.count()
    original = by_id(odd_docs)
    assert original[10].text[rows[10].removed[0].start:rows[10].removed[0].end].strip() == " ".join(PROSE)
    assert line_hashing.remove_repeated_units(no_docs).count() == 0


def test_only_long_repeats_go(spark):
    short, unspaced = "Licensed under the MIT license.", "東京は日本の首都であり世界でも最大級の都市の一つである。" * 3
    docs = spark.createDataFrame([(i, f"{short}\nown {i}\n{unspaced}\nown {i}") for i in (1, 2)], "doc_id int, text string")
    rows = by_id(line_hashing.remove_repeated_units(docs))
    assert rows[1].text == f"{short}\nown 1\n{unspaced}\nown 1" and rows[2].text == f"{short}\nown 2\nown 2"
    rows = by_id(line_hashing.remove_repeated_units(docs, min_bytes=8))
    assert rows[2].text == "own 2\nown 2"


def test_repeated_passages_equal_a_plain_scan(spark):
    """Every stretch of 30 bytes or more that an earlier place holds goes, whatever stands around it."""
    draw = np.random.default_rng(3)
    units = ["one two three. ", "Four,  five; ", "six! ", "\n", "seven eight nine ten eleven\n", "a. ", "twelve thirteen, "]
    texts = ["".join(units[i] for i in draw.integers(0, len(units), draw.integers(0, 14))) for _ in range(40)]
    rows = by_id(line_hashing.remove_repeated_units(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), min_bytes=30))
    seen, cut = set(), 0
    for number, text in enumerate(texts):
        parts = [p for p in re.findall(r".*?(?:\n|[.!?,;:]\s+|$)", text, re.S) if p]
        plain, gone = [" ".join(p.lower().split()) for p in parts], set()
        for first in range(len(parts)):
            for end in range(first + 1, len(parts) + 1):
                passage = tuple(p for p in plain[first:end] if p)
                if plain[first] and plain[end - 1] and len("".join(passage).encode()) >= 30:
                    gone.update(range(first, end) if passage in seen else ())
            # Only now, so that no passage counts as a repeat of itself.
            seen.update(tuple(p for p in plain[first:end] if p) for end in range(first + 1, len(parts) + 1) if plain[first])
        assert rows[number].text == "".join(p for i, p in enumerate(parts) if i not in gone)
        assert rows[number].text == "".join(
            c for i, c in enumerate(text) if not any(s.start <= i < s.end for s in rows[number].removed))
        cut += len(gone)
    assert cut > 50


def test_similar_lines_keep_the_earliest(odd_docs, no_docs):
    cut = fuzzy_lines.remove_similar_lines(odd_docs)
    rows = by_id(cut)
    assert rows[1].text == " ".join(PROSE) and rows[2].text == rows[3].text == ""  # an edited copy goes too
    assert rows[10].text == odd_docs.filter("doc_id = 10").first().text.split("\n")[0] + "\n"
    assert rows[7].text == "Été ▁ 東京 🎉\x00 end" and rows[8].text == LONG and rows[4].text is None and mine(cut)
    assert fuzzy_lines.remove_similar_lines(no_docs).count() == 0


def test_short_lines_that_repeat_go(spark):
    docs = spark.createDataFrame([(i, f"Released under the MIT license.\n}}\nown {i}") for i in (1, 2)], "doc_id int, text string")
    rows = by_id(fuzzy_lines.remove_similar_lines(docs))
    assert rows[1].text == "Released under the MIT license.\n}\nown 1" and rows[2].text == "}\nown 2"


def test_lines_at_the_threshold_share_a_band():
    """Made-up lines of random letters; each pair has 160 of 200 shingles in common."""
    letters = np.random.default_rng(2).integers(97, 123, (3000, 207), dtype=np.uint8)
    keys = []
    for lines in (letters[:, :187], np.hstack((letters[:, :167], letters[:, 187:]))):
        starts = np.arange(len(lines)) * lines.shape[1]
        keys.append(fuzzy_lines.band_keys(fuzzy_lines.signatures(lines.ravel(), starts, starts + lines.shape[1])))
    assert np.count_nonzero(~(keys[0] == keys[1]).any(axis=1)) <= 2


# Near duplicates

def test_near_duplicates_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    rows, words = [], [f"w{i}" for i in range(3000)]
    for family in range(12):
        base = list(rng.choice(words, 60))
        for copy in range(8):
            text = list(base)
            for place in rng.choice(60, rng.integers(0, 6), replace=False):
                text[place] = str(rng.choice(words))
            rows.append((family * 10 + copy, " ".join(text)))
    rows += [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "one two")]
    got = {r.doc_id: r for r in near_duplicates.mark_near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string"), words=2).collect()}
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = set(zip(w, w[1:])) or {tuple(w)} - {()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] < group[j]:
                    group[j], changed = group[i], True
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_one_near_duplicate_stays(odd_docs, no_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs, words=2)
    assert sorted(by_id(kept)) == [1, 4, 5, 6, 7, 8, 9, 10] and mine(kept)
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


# Quality rules

def test_text_statistics_equal_a_plain_count(odd_docs):
    docs = odd_docs.union(odd_docs.filter("doc_id = 1").withColumns({"doc_id": F.lit(20), "text": F.lit("a b c d e #\na b c d e #\n\n \n" * 3)}))
    judged = quality_rules.apply_quality_rules(docs)
    for r in judged.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {p for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for p in range(i, i + 5)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert not (r.base_failed and r.kept)
    assert mine(judged)


def test_compression_rejects_repetition_and_noise(spark):
    rng = np.random.default_rng(0)
    noise = "".join(map(chr, rng.integers(33, 127, 20_000)))
    rows = [(1, "same words again " * 2000), (2, noise), (3, LONG[:8000])]
    judged = by_id(spark.createDataFrame(rows, "doc_id int, text string").select(
        "doc_id", quality_rules.compression(F.col("text"), bands=(quality_rules.Band(256, 0.08, 0.75),)).alias("z")))
    assert [judged[i].z.in_band for i in (1, 2, 3)] == [False, False, True]


def test_standard_bands_reject_repetition_and_noise_of_every_length(spark):
    """The texts are made up: random characters, encoded random bytes, and repetition."""
    rng = np.random.default_rng(1)
    draw = lambda letters, n: "".join(rng.choice(list(letters), n))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ "
    bad, good = [], []
    for n in (300, 500, 700, 1000, 1400, 2000, 4000, 4500, 16_000, 60_000):
        encoded = base64.b64encode(rng.bytes(n)).decode()[:n]
        bad += [(n, "repetition", ("same words again " * n)[:n]),
                (n, "base64", "\n".join(encoded[i:i + 76] for i in range(0, n, 76))),
                (n, "printable", draw(map(chr, range(32, 127)), n)), (n, "letters", draw(letters, n))]
        if n >= 1400:
            bad.append((n, "ideographs", draw(map(chr, range(0x4E00, 0x9FA5)), n // 3)))
        if n >= 4000:
            bad.append((n, "lower case", draw(letters[:26] + " ", n)))
    good.append((0, "prose", " ".join(PROSE)))
    bad.append((0, "a quarter noise", LONG[:12_288] + draw(letters, 4096)))
    judged = spark.createDataFrame(bad + good, "n int, kind string, text string").select(
        "n", "kind", quality_rules.compression(F.col("text")).alias("z")).collect()
    assert [(r.n, r.kind) for r in judged if r.z.in_band] == [(0, "prose")]


# Decontamination

def test_benchmark_windows_equal_a_plain_search(spark, odd_docs, no_docs):
    items = [(1, " ".join(PROSE[5:17])), (2, "short, ONE!"), (3, ""), (4, None), (None, " ".join(PROSE)), (5, " ".join(PROSE[:9]) + " cat")]
    bench = spark.createDataFrame(items, "item_id int, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for at_once in (1_000_000, 2):  # one pass, and several
        found = decontamination.find_benchmark_text(odd_docs, bench, max_windows=at_once)
        for r in found.collect():
            words, hit, ids = split(r.text), set(), set()
            for item, text in items:
                w = split(text)
                for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
                    window = w[k:k + 10]
                    for p in range(len(words) - len(window) + 1):
                        if words[p] == window[0] and words[p:p + len(window)] == window:
                            hit |= set(range(p, p + len(window)))
                            ids |= {str(item)} if item else set()
            assert (r.n_words, set(r.hit_words), set(r["items"])) == (len(words), hit, ids)
        assert mine(found)
    assert decontamination.drop_contaminated(no_docs, bench).count() == 0
    assert sorted(by_id(decontamination.drop_contaminated(odd_docs, bench))) == [4, 5, 6, 7, 8]


# Classifiers

@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_languages_of_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, folder).join(docs, "doc_id").filter("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_odd_texts_have_a_language_or_none(odd_docs, no_docs):
    model = language_id.train_language_model(odd_docs.withColumn("lang", F.lit("en")))
    found = language_id.identify_languages(odd_docs, model)
    rows = by_id(found)
    assert [rows[i].lang_pred for i in (1, 4, 5, 6, 8)] == ["en", "und", "und", "und", "en"] and mine(found)
    assert language_id.train_language_model(no_docs.withColumn("lang", F.lit("en"))).languages == ()


def test_quality_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality_classifier.document_scores(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    good, bad = [r.score for r in rows if r.quality == 1], [r.score for r in rows if r.quality == 0]
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([s >= quality_classifier.KEEP_SCORE for s in good]) > 0.97


def test_odd_texts_have_a_score(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"))
    scored = quality_classifier.score_quality(odd_docs, quality_classifier.train_quality_model(odd_docs, labels))
    assert all(0 <= r.score <= 1 for r in scored.collect()) and mine(scored)
    assert quality_classifier.train_quality_model(no_docs, labels) is None
