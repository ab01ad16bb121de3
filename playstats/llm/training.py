"""Choosing training rows for the text classifiers: a fixed fold and bounded, repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold kept for evaluation; a null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def for_training(doc_id: Column) -> Column:
    """Whether labels of a document may be learned from: it has an id outside the held-out fold."""
    return doc_id.isNotNull() & ~held_out(doc_id)


def sample_ids(rows: DataFrame, per_class: int, class_col: str | None = None) -> DataFrame:
    """At most ``per_class`` distinct ``doc_id`` of each class, picked by a hash of the id.

    Each task passes on no more than that many rows of a class.
    """
    classes = [class_col] if class_col else []
    ids = rows.select("doc_id", *classes).distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if not class_col:
        return ids.orderBy(*order).limit(per_class)
    ranked = ids.withColumn("_rank", F.row_number().over(Window.partitionBy(class_col).orderBy(*order)))
    return ranked.filter(F.col("_rank") <= per_class).drop("_rank")


def fetch_texts(docs: DataFrame, ids: DataFrame, most: int) -> DataFrame:
    """The documents of a bounded sample of ids, again no more than ``most`` in case ids repeat."""
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return found.orderBy(F.xxhash64("doc_id", "text")).limit(most)
