"""Message topics, live from Kafka or replayed from a stored table.

Both give rows of Spark's Kafka source shape (``schemas.TOPIC_MESSAGE``); the
decoding jobs use only ``value`` (and the salting of hot keys may use the
rest), so they run unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamfeeds.schemas import TOPIC_MESSAGE
from streamfeeds.sources.tables import stream_parquet


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    streaming: bool = True,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic`` from its first offset (by default).

    The broker list is required; there is no default host. Needs the
    ``spark-sql-kafka-0-10`` package on the classpath.
    """
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of stored topic messages (Parquet, Kafka row shape)."""
    return spark.read.schema(TOPIC_MESSAGE).parquet(path)


def stream_topic_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream stored topic messages from a Parquet folder (watched for new
    files) or a single Parquet file."""
    reader = spark.readStream.schema(TOPIC_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_parquet(spark, reader, path)
