"""Removal of repeated passages by hashes of their normalised lines and clauses.

Every text is cut into units, which are normalised and hashed. Consecutive
units form passages just long enough to be worth removing. Equal passages are
grouped over the whole corpus, the earliest of each group stays, and all
others are cut out of their documents, with their original offsets on record.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.session import checkpoint_dir, table_path

# What ends a unit: a line feed, one with further blank lines, or a line feed or punctuation within a line.
SEPARATORS = {"line": r"\n", "paragraph": r"\n(?:[ \t\r]*\n)+", "clause": r"\n|(?<=[.!?,;:])\s+|(?<=[。！？，、；：])"}
_PASSAGES = "array<struct<digest:bigint,start:int,end:int>>"


def _shortest_passages(sizes: list[int], min_bytes: int) -> set[tuple[int, int]]:
    """From each unit on, and up to each unit, the fewest units (first, behind last) that hold ``min_bytes``."""
    total, found = [0, *accumulate(sizes)], set()
    end = 0
    for first in range(len(sizes)):
        while end < len(sizes) and total[end] - total[first] < min_bytes:
            end += 1
        if total[end] - total[first] < min_bytes:
            break
        found.add((first, end))
    first = 0
    for end in range(1, len(total)):
        while total[end] - total[first + 1] >= min_bytes:
            first += 1
        if total[end] - total[first] >= min_bytes:
            found.add((first, end))
    return found


def _passages(separator: str, min_bytes: int):
    ends = re.compile(separator)

    def split(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            text, units, start = text or "", [], 0
            for end in [*(m.end() for m in ends.finditer(text)), len(text)]:
                content = " ".join(text[start:end].lower().split()).encode()
                if content:
                    units.append((start, end, len(content), xxhash.xxh3_128_digest(content)))
                start = end
            digests = b"".join(unit[3] for unit in units)
            rows.append([{"digest": xxhash.xxh3_64_intdigest(digests[16 * a:16 * b]) - 2**63,
                          "start": units[a][0], "end": units[b - 1][1]}
                         for a, b in _shortest_passages([unit[2] for unit in units], min_bytes)])
        kind = pa.struct([("digest", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.list_(kind))

    return split


def without_spans(text: Column, spans: Column) -> Column:
    """What is left of a string or of UTF-8 bytes without the given spans, which are sorted and do not overlap."""
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    return F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(text, a + 1, b - a).cast("string")), "")


def _merged(spans: pa.Array) -> pa.Array:
    """Sorted spans with those that touch or overlap made one."""
    rows = []
    for found in spans.to_pylist():
        joined = []
        for span in sorted(found or [], key=lambda s: s["start"]):
            if joined and span["start"] <= joined[-1]["end"]:
                joined[-1]["end"] = max(joined[-1]["end"], span["end"])
            else:
                joined.append(span)
        rows.append(joined)
    return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def remove_repeated_units(docs: DataFrame, unit: str = "clause", min_bytes: int = 200) -> DataFrame:
    """Cut every repeated passage but its earliest occurrence out of ``text``.

    A passage is a stretch of consecutive units (``clause``, ``line`` or
    ``paragraph``) with ``min_bytes`` bytes or more, counted after
    normalisation, since many scripts put no blanks between words. Shorter
    repeats, such as a licence line that stands alone, stay. Passages are
    equal if their units have the same words, in any case and spacing. The
    earliest is that of the smallest ``doc_id``, then the first in the text; a
    null id comes last. Where a text repeats itself at once, one round of the
    repeated units stays. Rows that agree in both id and text count as one
    document and keep the same units.
    Adds ``removed``, the cut spans as original character offsets (start,
    end), each with the separator behind it. A null text stays null. The
    column replaces one of the same name.
    """
    split = F.arrow_udf(_passages(SEPARATORS[unit], min_bytes), _PASSAGES)
    merge = F.arrow_udf(_merged, "array<struct<start:int,end:int>>")
    doc = ["no_id", "id", "content"]
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("content"))
    # Flat rows with start and end in one number: there is about one passage for every 17 bytes of text.
    place = F.shiftleft(F.col("p.start").cast("bigint"), 32) + F.col("p.end")
    passages = (docs.select(key.alias("doc"), F.explode(split("text")).alias("p"))
                .select("doc.*", "p.digest", place.alias("place")))
    # Few passages repeat, so their places are compared only once bare counts have told which do.
    checkpoint_dir(docs.sparkSession)
    counts = passages.groupBy("digest").count().filter("count > 1")
    repeats = passages.join(counts, "digest", "left_semi").checkpoint()
    first = repeats.groupBy("digest").agg(F.min(F.struct(*doc, "place")).alias("first"))
    span = F.struct(F.shiftright("place", 32).cast("int").alias("start"),
                    F.col("place").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("end"))
    # Moved to their documents as they are: half-built lists would take several times the space.
    removed = (repeats.join(first, "digest").filter(F.struct(*doc, "place") > F.col("first")).select(*doc, "place")
               .repartition(*doc).groupBy(*doc).agg(F.collect_set(span).alias("found"))
               .select(F.struct(*doc).alias("_of"), merge("found").alias("removed")))
    own = docs.withColumn("_doc", key).drop("removed")
    joined = own.join(removed, F.col("_doc") == F.col("_of"), "left").drop("_doc", "_of")
    return joined.withColumns({
        "removed": F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>")),
        "text": F.when(F.col("removed").isNull(), F.col("text")).otherwise(without_spans(F.col("text"), F.col("removed")))})


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or place already holds."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeated_units(docs).select(
        "doc_id", F.size("removed").cast("bigint").alias("n_removed"), "removed", "text")
