"""Benchmark decontamination: find documents that hold passages of benchmark items.

Items are cut into windows of consecutive words. The words of each window are
ordered by how rare they are in the whole corpus; a text can hold the window
only if it has the rarest of them. Documents are therefore searched for those
words alone, at places where the window still fits into the text, and every
window found this way is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm import byte_text
from playstats.session import checkpoint_dir, table_path

WINDOW = 10
_MARKS = 1 << 20
_STEP = 1 << 14


def _words(data: np.ndarray) -> np.ndarray:
    return byte_text.word_hashes(byte_text.lower(data), byte_text.ALPHANUMERIC)


def _item_windows(size: int):
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for data in byte_text.byte_arrays(texts):
            words = _words(data).view(np.int64)
            width = min(size, len(words))
            rows.append([words[i:i + width] for i in range(len(words) - width + 1)] if width else [])
        return pa.array(rows, pa.list_(pa.list_(pa.int64())))

    return cut


def benchmark_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``size`` words, as word hashes, with the ids of the items that hold them.

    An item with fewer words is one window; one without words has none. The
    windows of an item without an id count too, with no id to name.
    """
    cut = F.arrow_udf(_item_windows(size), "array<array<bigint>>")
    return (items.select(F.col("item_id").cast("string").alias("item_id"), F.explode(cut("text")).alias("words"))
            .groupBy("words").agg(F.collect_set("item_id").alias("items")))


def _marks(words: np.ndarray) -> np.ndarray:
    """A table that tells most words that are not in ``words`` at one look."""
    table = np.zeros(_MARKS, bool)
    table[words >> np.uint64(44)] = True
    return table


def corpus_counts(docs: DataFrame, vocabulary: np.ndarray, text_col: str = "text") -> np.ndarray:
    """How often each word hash of the sorted ``vocabulary`` occurs in all texts."""
    marks = _marks(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for data in byte_text.byte_arrays(batch.column(0)):
                words = _words(data)
                words = words[marks[words >> np.uint64(44)]]
                words = words[byte_text.is_in(words, vocabulary)]
                np.add.at(totals, np.searchsorted(vocabulary, words), 1)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["word", "n"])

    found = (docs.select(text_col).mapInArrow(count, "word bigint, n bigint")
             .groupBy("word").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(len(vocabulary), np.int64)
    totals[found["word"].to_numpy()] = found["n"].to_numpy()
    return totals


class WindowIndex:
    """A block of windows, sorted by the rarest word of each."""

    def __init__(self, windows: list[np.ndarray], items: list[list[str]], rarity: dict[int, int]):
        self.items = items
        self.sizes = np.array([len(w) for w in windows], np.int64)
        self.words = np.zeros((len(windows), max(self.sizes, default=0)), np.uint64)
        for row, window in zip(self.words, windows):
            row[:len(window)] = window
        self.offsets = np.array([min(range(len(w)), key=lambda i: (rarity[int(w[i])], i)) for w in windows], np.int64)
        rarest = self.words[np.arange(len(windows)), self.offsets]
        self.order = np.argsort(rarest, kind="stable")
        self.keys = rarest[self.order]
        self.marks = _marks(self.keys)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of every window that occurs in a text given by its word hashes."""
        places = np.flatnonzero(self.marks[words >> np.uint64(44)])
        starts, numbers = [], []
        for begin in range(0, len(places), _STEP):
            at = places[begin:begin + _STEP]
            low = np.searchsorted(self.keys, words[at], "left")
            many = np.searchsorted(self.keys, words[at], "right") - low
            at, low, many = at[many > 0], low[many > 0], many[many > 0]
            if not len(at):
                continue
            entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            window = self.order[entry]
            start = np.repeat(at, many) - self.offsets[window]
            fits = (start >= 0) & (start + self.sizes[window] <= len(words))
            start, window = start[fits], window[fits]
            for k in range(self.words.shape[1]):
                place = np.minimum(start + k, len(words) - 1)
                same = (words[place] == self.words[window, k]) | (k >= self.sizes[window])
                start, window = start[same], window[same]
            starts.append(start)
            numbers.append(window)
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *numbers])

    def search(self, texts: pa.Array) -> pa.Array:
        """Word count, positions of words inside found windows, and their items, for each text."""
        counts, hit, items = [], [], []
        for data in byte_text.byte_arrays(texts):
            words = _words(data)
            starts, numbers = self.find(words)
            inside = np.zeros(len(words), bool)
            for size in set(self.sizes[numbers].tolist()):
                inside |= byte_text.covered(starts[self.sizes[numbers] == size], size, len(words))
            counts.append(len(words))
            hit.append(np.flatnonzero(inside).astype(np.int32))
            items.append(sorted({item for n in set(numbers.tolist()) for item in self.items[n]}))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hit, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
            ["n_words", "hit_words", "items"])


def find_benchmark_text(docs: DataFrame, items: DataFrame, size: int = WINDOW, text_col: str = "text",
                        max_windows: int = 1_000_000) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` to every document.

    ``hit_words`` are the positions of the words that lie inside a window of
    an item (columns item_id and text), ``items`` the ids of those items, as
    strings, as far as they have one. A null text has no words. At most ``max_windows`` windows travel
    to the tasks at once (about 100 bytes each); a larger benchmark is
    searched for in several passes over the documents. Added columns replace
    columns of the same name.
    """
    windows = benchmark_windows(items, size)
    blocks = max(1, -(-windows.count() // max_windows))
    found = docs.withColumns({"n_words": F.lit(0).cast("bigint"), "hit_words": F.array().cast("array<int>"),
                              "items": F.array().cast("array<string>")})
    for block in range(blocks):
        if block:
            checkpoint_dir(docs.sparkSession)
            found = found.checkpoint()
        part = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).toArrow()
        hashes = [np.array(w, np.int64).view(np.uint64) for w in part["words"].to_pylist()]
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        counts = corpus_counts(docs, vocabulary, text_col) if len(vocabulary) else vocabulary
        index = WindowIndex(hashes, part["items"].to_pylist(), dict(zip(vocabulary.tolist(), counts.tolist())))
        search = F.arrow_udf(index.search, "struct<n_words:bigint,hit_words:array<int>,items:array<string>>")
        found = (found.withColumn("_found", search(text_col))
                 .withColumns({"n_words": F.col("_found.n_words"),
                               "hit_words": F.array_union("hit_words", "_found.hit_words"),
                               "items": F.array_union("items", "_found.items")})
                 .drop("_found"))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, with their own columns."""
    marked = find_benchmark_text(docs.select(F.struct("*").alias("_row"), "text"), items)
    return marked.filter(F.size("hit_words") == 0).select("_row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))
