"""Streaming sinks.

Every sink appends: rows are never retracted. Sinks that take a checkpoint
folder resume from it after a stop; the folder must be on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def write_console(
    stream: DataFrame,
    view: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    num_rows: int = 20,
    truncate: bool = True,
    available_now: bool = False,
    on_batch: Callable[[int, int], None] | None = None,
) -> StreamingQuery:
    """Print the first rows of every micro-batch (for watching a job, not for data).

    ``view`` makes what is shown from each batch. Only the ``num_rows`` rows
    that are printed reach the driver. ``on_batch`` gets each batch's id and
    its full number of input rows, counted on the executors.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        view(batch).show(num_rows, truncate)
        if on_batch:
            on_batch(batch_id, batch.count())

    return _trigger(stream.writeStream.foreachBatch(show), available_now, None).start()


def write_kafka(
    messages: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish ``value`` (and ``key`` if present) to ``topic``.

    Delivery is at least once: after a failure the last batch may be sent
    again. The broker list and the checkpoint are required.
    """
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    if not checkpoint:
        raise ValueError("checkpoint is required")
    if "value" not in messages.columns:
        raise ValueError("a topic sink needs a 'value' column")
    writer = (
        messages.writeStream.outputMode("append")
        .format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def write_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append to a Parquet table that commits each micro-batch exactly once.

    Spark's file sink records every committed batch in the table's metadata
    log, so a batch re-run after a failure replaces rather than repeats its
    files, and readers see only committed files.
    """
    writer = (
        stream.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, processing_time).start()


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing micro-batch ``n`` to ``path/batch_id=n``.

    A batch replayed after a crash (same id, same input offsets) replaces its
    own folder, so the table holds every batch exactly once even when the
    crash came after the write and before Spark recorded the batch as done.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def write_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    writer: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Append each micro-batch to ``path`` through ``batch_writer`` (or ``writer``)."""
    query = (
        stream.writeStream.foreachBatch(writer or batch_writer(path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(query, available_now, processing_time).start()
