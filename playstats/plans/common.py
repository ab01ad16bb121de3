"""Helpers shared by the jobs: publishing a model and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playstats.session import fresh_dir
from playstats.sources import publish_table


def published(spark: SparkSession, df: DataFrame, name: str,
              partition_by: list[str] | None = None, path: str | None = None,
              spread_by: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` (replacing it) and return the stored rows.

    The result reads the written files, so later steps start from the table
    instead of recomputing the plan, and the column order and types are the
    model's own (partition columns are moved back into place).
    """
    target = path or fresh_dir(spark, name)
    if partition_by:
        # Range-partition on the partition columns first, so each task writes
        # files for a few partition values instead of one small file for
        # every value it happens to hold. ``spread_by`` then divides a value
        # that holds many rows over several tasks.
        df = df.repartitionByRange(*partition_by, *([spread_by] if spread_by else []))
    publish_table(df, name, target, partition_by=partition_by)
    stored = spark.read.schema(_stored_schema(df.schema, partition_by)).parquet(target)
    return stored.select(*df.columns)


def _stored_schema(schema: T.StructType, partition_by: list[str] | None) -> T.StructType:
    if not partition_by:
        return schema
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [schema[p] for p in partition_by]
    return T.StructType(data + parts)
