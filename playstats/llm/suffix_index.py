"""Removal of long byte strings that occur more than once, found with a family of suffix tables.

Indexing every suffix of every text would take many times the space of the
texts. Here a string of ``length`` bytes is represented by one suffix inside
it: the one whose first 100 bytes have the smallest hash. Equal strings choose
the same suffix, so strings that repeat always meet in the index. The strings that
choose one suffix start next to each other, which makes them one run.

New batches are counted by the hash of the suffixes' first bytes, joined with
the existing levels to find equal ones, and then merged with a level of their
own size, so there are never more than about log2(batches) levels. The levels
serve one call and are not kept for later ones.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playstats.llm import byte_text
from playstats.llm.similarity import stored
from playstats.session import table_path

HEAD = 100
_RUNS = "array<struct<suffix:bigint,context:bigint,start:int,stop:int>>"
_PLACE = np.uint64(0xFFFFFFFF)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, 2**64 - 1, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def runs(data: np.ndarray, length: int):
    """Runs of string starts that choose the same suffix.

    Gives the suffix's hash, a hash of all the bytes that the run's strings
    cover and of the suffix's place in them, and the first start and the end of the run.
    """
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    sums = byte_text.prefix_sums(data)
    heads = np.arange(len(data) - HEAD + 1)
    hashes = byte_text.mix((sums[HEAD:] - sums[:-HEAD]) * byte_text.powers(len(data))[1][:len(heads)])
    chosen = _sliding_min((hashes & ~_PLACE) | heads.astype(np.uint64), length - HEAD + 1)
    chosen = (chosen & _PLACE).astype(np.int64)
    start = np.append(0, np.flatnonzero(chosen[1:] != chosen[:-1]) + 1)
    stop = np.append(start[1:], len(chosen))
    covered = byte_text.span_hashes(sums, start, stop + length - 1)
    place = (chosen[start] - start).astype(np.uint64)
    return hashes[chosen[start]], byte_text.mix(covered + place * byte_text.mix(np.array([3], np.uint64))), start, stop


def _runs_of(length: int):
    def find(texts: pa.Array) -> pa.Array:
        parts = [runs(data, length) for data in byte_text.byte_arrays(texts)]
        columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.zeros(0, np.uint64)] * 4
        values = pa.StructArray.from_arrays(
            [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)),
             pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32))],
            ["suffix", "context", "start", "stop"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(p[0]) for p in parts)]).astype(np.int32)), values)

    return find


def _string_hashes(length: int):
    """Hashes of the strings that start in the given runs of each text, in order."""

    def find(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for data, spans in zip(byte_text.byte_arrays(texts), wanted.to_pylist()):
            sums = byte_text.prefix_sums(data)
            for span in spans:
                starts = np.arange(span["start"], span["stop"])
                span["strings"] = byte_text.span_hashes(sums, starts, starts + length).view(np.int64)
            rows.append(spans)
        kind = pa.struct([("context", pa.int64()), ("n", pa.int64()), ("strings", pa.list_(pa.int64()))])
        return pa.array(rows, pa.list_(kind))

    return find


def _remove(length: int):
    """What is left of each text without the strings that start in the given spans."""

    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        kept, removed = [], []
        for data, spans in zip(byte_text.byte_arrays(texts), repeats.to_pylist()):
            steps = np.zeros(len(data) + 2, np.int32)
            if spans:
                np.add.at(steps, [1 + s["start"] for s in spans], 1)
                np.add.at(steps, [s["stop"] + length for s in spans], -1)
            inside = np.cumsum(steps) > 0
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            kept.append(data[~inside[1:-1]].tobytes())
            removed.append([{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, kind)], ["kept", "removed"])

    return cut


class SuffixIndex:
    """Levels of suffix hashes, each about twice the size of the one before it."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Index a batch and return its suffixes that occur twice in it or once more in an older batch."""
        table = stored(suffixes.groupBy("suffix").agg(F.count("*").alias("n")))
        matches = [table.filter("n > 1").select("suffix")]
        matches += [table.join(level, "suffix", "left_semi").select("suffix") for level in self.levels.values()]
        found = stored(reduce(DataFrame.union, matches).distinct())
        size = 0
        while size in self.levels:
            merged = table.union(self.levels.pop(size)).groupBy("suffix").agg(F.sum("n").alias("n"))
            table, size = stored(merged), size + 1
        self.levels[size] = table
        return found


def remove_repeated_strings(docs: DataFrame, length: int = 200, batches: int = 4) -> DataFrame:
    """Cut every byte out that lies in a string of ``length`` bytes which also starts anywhere else.

    Texts count as UTF-8 bytes and a null text as an empty one. All copies go,
    in the same document too, and strings are judged on the texts as given.
    Adds ``kept``, the remaining bytes (cuts may split a character), and
    ``removed``, the cut spans as original byte offsets (start, end). They
    replace columns of the same name. Strings with the same 64-bit hash count
    as equal. The texts are indexed in ``batches`` parts.
    """
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    find = F.arrow_udf(_runs_of(length), _RUNS)
    every = stored(docs.select(key.alias("doc"), F.explode(find("text")).alias("run")).select("doc.*", "run.*"))
    index = SuffixIndex()
    matches = reduce(DataFrame.union, [
        index.add(every.filter(F.pmod("a", F.lit(batches)) == batch).select("suffix")) for batch in range(batches)])
    suspects = stored(every.join(matches.distinct(), "suffix"))

    # Runs that agree in all their bytes repeat as a whole. Where the same suffix has
    # several kinds of run, one example of each kind is compared string by string.
    kinds = stored(suspects.groupBy("context").agg(
        F.count("*").alias("n"), F.first("suffix").alias("suffix"),
        F.min(F.struct("a", "b", "start", "stop")).alias("example")))
    several = kinds.groupBy("suffix").agg(F.count("*").alias("kinds")).filter("kinds > 1").select("suffix")
    examples = (kinds.join(several, "suffix").groupBy("example.a", "example.b")
                .agg(F.collect_list(F.struct("context", "n", "example.start", "example.stop")).alias("runs")))
    texts = docs.select(key.alias("doc"), "text").join(
        examples, (F.col("doc.a") == F.col("a")) & (F.col("doc.b") == F.col("b")))
    hashes = F.arrow_udf(_string_hashes(length), "array<struct<context:bigint,n:bigint,strings:array<bigint>>>")
    strings = (texts.select(F.explode(hashes("text", "runs")).alias("run"))
               .select("run.context", "run.n", F.posexplode("run.strings").alias("place", "string")))
    others = Window.partitionBy("string")
    partly = (strings.withColumn("least", F.min("context").over(others)).withColumn("most", F.max("context").over(others))
              .filter("n = 1 and least < most").groupBy("context").agg(F.collect_set("place").alias("places")))

    whole = suspects.join(kinds.filter("n > 1").select("context"), "context").select("a", "b", "start", "stop")
    parts = (kinds.join(partly, "context").select("example.*", F.explode("places").alias("place"))
             .select("a", "b", (F.col("start") + F.col("place")).alias("start"),
                     (F.col("start") + F.col("place") + 1).alias("stop")))
    repeats = whole.union(parts).groupBy("a", "b").agg(F.collect_set(F.struct("start", "stop")).alias("_repeats"))
    repeats = repeats.withColumnsRenamed({"a": "_a", "b": "_b"})
    own = docs.drop("kept", "removed").withColumn("_doc", key)
    joined = own.join(repeats, (F.col("_doc.a") == F.col("_a")) & (F.col("_doc.b") == F.col("_b")), "left")
    cut = F.arrow_udf(_remove(length), "struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    return (joined.withColumn("_cut", cut("text", "_repeats"))
            .withColumns({"kept": F.col("_cut.kept"), "removed": F.col("_cut.removed")})
            .drop("_cut", "_doc", "_a", "_b", "_repeats"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document lie in repeated strings of 200 bytes, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    cut = remove_repeated_strings(docs)
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                      n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
