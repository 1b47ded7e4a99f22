"""Structured Streaming of snapshot loads into a latest-row table.

Raw snapshot files are read as a stream with the declared raw schema, typed
and cleaned as in ingestion, and each micro-batch is upserted into a
versioned table (:func:`operators.snapshot.merge_batch`) keyed by the batch's
epoch. Progress lives in the checkpoint folder, so a restart resumes after the
last committed batch; a batch replayed after a failure makes its own
version again with the same rows, so nothing is lost or counted twice.

No watermark is set: a row loaded long after its season still competes on
``loaded_at`` like any other, and the merge keeps only one row per key, so
state stays the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.snapshot import merge_batch, read_current
from ..sources.panel import CLEAN_SCHEMA, RAW_SCHEMA, clean_panel


def start_latest_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_pattern: str | None = None,
):
    """Start the stream from the raw panel Parquet files in folder ``source`` into ``target``.

    ``file_pattern`` (a glob on file names) restricts which files of the
    folder belong to the stream.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    cleaned = clean_panel(reader.parquet(source))

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(batch, target, version=epoch_id)

    writer = cleaned.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_until_caught_up(spark: SparkSession, source: str, target: str, checkpoint: str, **options) -> DataFrame | None:
    """Consume everything available, stop, and return the latest table."""
    query = start_latest_stream(spark, source, target, checkpoint, **options)
    query.awaitTermination()
    return read_current(spark, target, CLEAN_SCHEMA)
