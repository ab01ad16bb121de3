"""The incremental fact load as a Structured Streaming job.

A delivery is any number of Parquet files in a folder of its own. Once all of
them are written it is announced by one row in a manifest. The stream reads
the manifest one announcement at a time, and ``foreachBatch`` merges the whole
of that delivery, through the same selection and upsert as the batch job.
Progress is durable twice over: the stream's checkpoint records which
announcements were read, and the fact store's ledger which deliveries were
merged, so a trigger replayed after a crash changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playstats import schemas
from playstats.operators import incremental as inc
from playstats.plans.fact_store import FactStore


MANIFEST = "batch_id bigint, loaded_at timestamp_ntz, path string"


def announce_delivery(spark: SparkSession, manifest: str, batch_id: int, loaded_at: dt.datetime, path: str) -> None:
    """Tell the stream that all files of a delivery lie in ``path``. Call it after the last one is written."""
    row = spark.createDataFrame([(batch_id, loaded_at, path)], MANIFEST)
    row.coalesce(1).write.mode("append").parquet(manifest)


def apply_trigger(store: FactStore, announced: DataFrame, epoch_id: int) -> None:
    """Merge every newly announced delivery, with all of its files, in batch_id order."""
    for row in announced.orderBy("batch_id").collect():
        files = store.spark.read.schema(schemas.INCREMENTS).parquet(row["path"])
        store.apply(row["batch_id"], inc.stage_batch(files), run_at=row["loaded_at"])


def start_fact_stream(spark: SparkSession, manifest: str, store: FactStore, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream of deliveries announced in ``manifest`` into ``store``; ``checkpoint`` holds its progress.

    With ``available_now`` the query processes everything announced so far and
    stops; otherwise it keeps polling for new deliveries.
    """
    writer = (spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", 1).parquet(manifest).writeStream
              .foreachBatch(lambda df, epoch_id: apply_trigger(store, df, epoch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_fact_stream(spark: SparkSession, manifest: str, store: FactStore, checkpoint: str) -> FactStore:
    """Process every announced delivery and wait for the stream to finish."""
    query = start_fact_stream(spark, manifest, store, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store
