"""Run a stream over everything available, then read its result as a table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamfeeds.session import ROCKSDB_STATE_STORE, SMALL_FILES, shared_dir
from streamfeeds.streaming.sinks import write_table

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def _settings(spark: SparkSession, wanted: dict[str, str]) -> Iterator[None]:
    """Session settings for this block; the session's own values are restored as it ends."""
    previous = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Run streams over many small files inside this block, from start to stop.

    A file stream lists and deals its files by the settings that its session
    has at each batch.
    """
    with _settings(spark, SMALL_FILES):
        yield


@contextmanager
def join_state(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start stream-stream joins inside this block with state in RocksDB.

    A stateful query fixes its state store, and from
    ``spark.sql.shuffle.partitions`` its number of state partitions, when it
    first starts, and keeps them in its checkpoint. Each query copies the
    session settings when it starts, so the session's own values are restored
    as the block ends.
    """
    wanted = dict(ROCKSDB_STATE_STORE)
    if partitions is not None:
        wanted[SHUFFLE_PARTITIONS] = str(partitions)
    with _settings(spark, wanted):
        yield


def run_to_table(
    spark: SparkSession,
    stream: DataFrame,
    name: str,
    folder: str | None = None,
) -> DataFrame:
    """Process all input now available, append it to a table, return the table.

    The table and its checkpoint go in ``folder`` (by default a new folder
    under the session's shared checkpoint folder). Running again on the same
    folder resumes from the checkpoint and appends only new input. Start joins
    of streams inside ``join_state``.
    """
    base = folder or shared_dir(spark, name)
    query = write_table(stream, f"{base}/table", f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")
    return spark.read.schema(stream.schema).parquet(f"{base}/table")
