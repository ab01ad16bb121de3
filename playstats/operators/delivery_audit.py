"""Audit of deliveries: what each one brought that was not there before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats import schemas


def audit_deliveries(plays: DataFrame) -> DataFrame:
    """One row per ``batch_id`` of the delivered plays (event columns and ``batch_id``), compared with all lower ones.

    Every event of a delivery is new, corrected (a known event with a row
    that no earlier delivery had) or re-sent. New events count as late if
    none of their rows is later than all earlier deliveries; those an
    incremental load would skip. Nulls equal nulls.

    Copies are counted first, and windows run over one row per delivery, so
    an event or a row sent millions of times is no load for a single task.
    """
    row = schemas.EVENT_COLUMNS
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in row])
    rows = plays.groupBy("batch_id", *row).agg(F.count(F.lit(1)).alias("copies"))
    seen_before = F.min("batch_id").over(Window.partitionBy(*row)) < F.col("batch_id")
    events = (rows.withColumn("changed", ~seen_before)
              .groupBy("batch_id", "event_id").agg(
                  F.max("changed").alias("changed"), F.max("stream_timestamp").alias("latest"), F.sum("copies").alias("rows"),
                  F.sum(F.when(incomplete, F.col("copies")).otherwise(0)).alias("incomplete"))
              .withColumn("new", F.min("batch_id").over(Window.partitionBy("event_id")) == F.col("batch_id"))
              .checkpoint())

    # One row per delivery.
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = (events.groupBy("batch_id").agg(F.max("latest").alias("latest"))
               .select("batch_id", F.max("latest").over(earlier).alias("reached")))
    late = F.col("new") & F.col("reached").isNotNull() & ~F.coalesce(F.col("latest") > F.col("reached"), F.lit(False))
    return events.join(F.broadcast(reached), "batch_id").groupBy("batch_id").agg(
        F.sum("rows").alias("delivered_rows"),
        F.count_if("new").alias("new_events"),
        F.count_if(~F.col("new") & F.col("changed")).alias("corrected_events"),
        F.count_if(~F.col("new") & ~F.col("changed")).alias("resent_events"),
        F.count_if(late).alias("late_events"),
        F.sum("incomplete").alias("incomplete_rows"))
