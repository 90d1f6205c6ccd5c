"""Tables that keep the newest rows of every key.

Each micro-batch writes rows only for the keys that it touches, in a folder of
its own, ``batch_id=n``. A key's rows in the newest of these folders replace all
earlier ones. A batch that is run again after a failure replaces its own folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfeeds.session import shared_dir
from streamfeeds.sources.tables import is_folder
from streamfeeds.streaming.runs import join_state
from streamfeeds.streaming.sinks import batch_writer

BATCH = "batch_id"


def stored_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All rows under ``path`` with their ``batch_id``; none if nothing has been written yet."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not is_folder(spark, path):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(path)


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that the newest batch of each key wrote; null is no key."""
    newest = rows.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return rows.join(newest, [*keys, BATCH], "left_semi").drop(BATCH)


def run_to_keyed_table(
    spark: SparkSession,
    stream: DataFrame,
    name: str,
    keys: Sequence[str],
    folder: str | None = None,
    output_mode: str = "update",
    replaced: Callable[[DataFrame, int, str], DataFrame] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Process all input now available and return the newest rows of every key.

    In update mode an aggregation hands on the keys that a batch changed. For
    rows that no aggregation can keep, ``replaced`` gets the batch, its id and
    the table's folder, and returns the new rows, of ``schema``, of the keys it
    touches. Running again on the same ``folder`` goes on from the checkpoint.
    """
    base = folder or shared_dir(spark, name)
    write = batch_writer(f"{base}/table")

    def update(batch: DataFrame, batch_id: int) -> None:
        write(replaced(batch, batch_id, base) if replaced else batch, batch_id)

    with join_state(spark):
        writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", f"{base}/checkpoint")
        query = writer.trigger(availableNow=True).foreachBatch(update).start()
    query.awaitTermination()
    return newest_rows(stored_batches(spark, f"{base}/table", schema or stream.schema), keys)
