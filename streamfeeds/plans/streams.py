"""Streaming jobs: decode the topics, join them, publish keyed JSON.

The ``*_stream`` builders return streaming DataFrames for any message source
(Kafka or stored topic tables). The jobs named after their results run the
stream over the stored topics in ``data_dir`` into a table that commits once
per batch and return that table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamfeeds.operators import customer_birth_years as birth_years_of
from streamfeeds.operators import customer_records as records_of
from streamfeeds.operators import decode_change_feed, decode_risk_events, enrich, extract_log_risk, to_messages
from streamfeeds.plans.topics import MESSAGE_ID, hot_customers, risk_messages, shuffle_partitions
from streamfeeds.sources import read_kafka, stream_line_table, stream_lines, stream_topic_table
from streamfeeds.sources.tables import table_path
from streamfeeds.streaming import (
    deal_keys,
    join_state,
    run_to_table,
    write_console,
    write_kafka,
    write_table,
)

#: View under which the decoded risk stream is exposed to SQL.
RISK_VIEW = "CustomerRisk"
#: Topic the enriched risk messages are published to.
PUBLISH_TOPIC = "customer-risk"
#: Topic the decoded change-feed members are republished to.
PAYLOAD_TOPIC = "test-output"
#: Topic names of the live feeds.
RISK_TOPIC = "risk-events"
CHANGE_TOPIC = "sorted-set-changes"
#: Messages per topic per micro-batch on live topics. A first start from the
#: earliest offset replays the whole retained topic; the cap turns that into
#: batches of bounded size instead of one batch holding the whole history.
MAX_OFFSETS_PER_TRIGGER = 20_000_000
#: Files per micro-batch when a stream starts over a stored backlog; the
#: ``availableNow`` trigger honours it, so a large backlog is processed in
#: bounded batches that each commit (and can be retried) on their own.
MAX_FILES_PER_TRIGGER = 1000


def _risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_topic_table(spark, table_path(data_dir, "risk_topic"), MAX_FILES_PER_TRIGGER)


def _change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_topic_table(spark, table_path(data_dir, "change_topic"), MAX_FILES_PER_TRIGGER)


def _line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_line_table(spark, table_path(data_dir, "app_log_lines"), MAX_FILES_PER_TRIGGER)


def customer_risk_stream(
    risk_messages_stream: DataFrame,
    change_messages_stream: DataFrame,
    hot_keys: Sequence[str] | Mapping[str, int] = (),
    salt_buckets: int = 16,
    spread_by: Sequence[str] = MESSAGE_ID,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Keyed JSON messages of every risk event joined to its birth years.

    ``key`` is the customer; ``value`` is
    ``{"customer":..,"score":..,"email":..,"birthYear":..}`` with all members
    as JSON strings and null members left out. Join state keeps
    the bucket each row was stored under, so a checkpointed run must keep its
    hot keys across restarts, or change them with ``dealt_customer_risk_stream``.
    """
    events = decode_risk_events(risk_messages_stream, ("customer", "score"), keep=spread_by)
    years = birth_years_of(change_messages_stream)
    joined = enrich(events, years, hot_keys=hot_keys, salt_buckets=salt_buckets, spread_by=spread_by, copies=copies)
    return to_messages(joined, key="customer")


def dealt_customer_risk_stream(
    risk_messages_stream: DataFrame,
    change_messages_stream: DataFrame,
    checkpoint: str,
    hot_keys: Sequence[str] | Mapping[str, int] | Callable[[], Mapping[str, int]] = (),
    buckets: int = 16,
) -> DataFrame:
    """``customer_risk_stream`` for a job that restarts on ``checkpoint`` and may name more hot customers each time."""
    spark = risk_messages_stream.sparkSession
    profiles = birth_years_of(change_messages_stream).schema
    deal = deal_keys(spark, checkpoint, hot_keys, profiles, default_buckets=buckets)
    return customer_risk_stream(risk_messages_stream, change_messages_stream, deal.buckets, copies=deal.copies)


def risk_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer and score of every risk message, decoded as a stream."""
    stream = decode_risk_events(_risk_stream(spark, data_dir), ("customer", "score"))
    return run_to_table(spark, stream, "risk_topic_events")


def risk_topic_events_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer, score and risk date of every risk message, decoded as a stream."""
    stream = decode_risk_events(_risk_stream(spark, data_dir))
    return run_to_table(spark, stream, "risk_topic_events_dated")


def risk_events_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded risk stream exposed as a view and selected with SQL."""
    decode_risk_events(_risk_stream(spark, data_dir)).createOrReplaceTempView(RISK_VIEW)
    stream = spark.sql(f"SELECT customer, score FROM {RISK_VIEW}")
    return run_to_table(spark, stream, "risk_events_by_sql")


def change_feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set key and decoded first member of every change message, as a stream."""
    stream = decode_change_feed(_change_stream(spark, data_dir))
    return run_to_table(spark, stream, "change_feed_decode")


def customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """birthDay and email of the first member of every change message."""
    stream = records_of(_change_stream(spark, data_dir))
    return run_to_table(spark, stream, "customer_records")


def customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and birth year of every customer write, as a stream."""
    stream = birth_years_of(_change_stream(spark, data_dir))
    return run_to_table(spark, stream, "customer_birth_years")


def change_payload_stream(change_messages_stream: DataFrame) -> DataFrame:
    """Unkeyed messages (``value`` only) holding each decoded first member."""
    return decode_change_feed(change_messages_stream).select("customer").withColumnRenamed("customer", "value")


def change_payload_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages republished to the payload topic, one per change message.

    Written here to a table standing in for the topic; ``write_kafka`` sends
    the same frame to a broker.
    """
    return run_to_table(spark, change_payload_stream(_change_stream(spark, data_dir)), "change_payload_publish")


def log_risk_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed risk records of the INFO risk lines, read as a stream of landed lines."""
    stream = extract_log_risk(_line_stream(spark, data_dir))
    return run_to_table(spark, stream, "log_risk_extract")


def log_stream_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored log line, unchanged, read as a stream of landed files."""
    stream = _line_stream(spark, data_dir)
    return run_to_table(spark, stream, "log_stream_raw")


def customer_risk_publish(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The flagship: both topics streamed, joined by email, published as keyed JSON.

    Hot customers are found from the stored risk topic before the stream
    starts. Join state is kept in RocksDB. ``partitions``
    sets the join's state partitions (default: the session's shuffle
    partitions).
    """
    hot = hot_customers(risk_messages(spark, data_dir), partitions=partitions)
    stream = customer_risk_stream(_risk_stream(spark, data_dir), _change_stream(spark, data_dir), hot_keys=hot)
    with join_state(spark, partitions):
        return run_to_table(spark, stream, "customer_risk_publish")


def each_message_once(messages: DataFrame, repeated_within: str, sent: str = "timestamp", identity: str = "id") -> DataFrame:
    """A stream of messages without those sent again.

    A publisher that delivers at least once repeats whole batches after a
    failure. ``identity`` tells messages apart, ``sent`` is when they were sent,
    and ``repeated_within`` is the longest time to a repetition, with what
    the topic may be out of order added. Ids are forgotten after that, so the
    state stays as large as that much of the topic.
    """
    return messages.withWatermark(sent, repeated_within).dropDuplicatesWithinWatermark([identity])


def console_micro_batches(spark: SparkSession, data_dir: str, num_rows: int = 20) -> DataFrame:
    """Show each micro-batch of the decoding streams on the console.

    Runs the three console jobs (raw log lines, risk events, birth years),
    each printing the first rows of every micro-batch as it is processed.
    Returns one row per micro-batch: the job, its batch id and how many input
    rows it held.
    """
    jobs = {
        "log_lines": (_line_stream(spark, data_dir), lambda lines: lines),
        "risk_events": (_risk_stream(spark, data_dir), lambda batch: decode_risk_events(batch, ("customer", "score"))),
        "birth_years": (_change_stream(spark, data_dir), birth_years_of),
    }
    batches = []
    for name, (stream, view) in jobs.items():
        record = lambda batch_id, rows, name=name: batches.append((name, batch_id, rows))
        write_console(stream, view, num_rows=num_rows, available_now=True, on_batch=record).awaitTermination()
    return spark.createDataFrame(batches, "job string, batch_id bigint, input_rows bigint")


def _live_options(max_offsets_per_trigger: int | None, min_partitions: int | None) -> dict:
    options = {}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        # Split topic partitions into more Spark tasks, so the JSON parse is
        # spread over the cluster rather than over the topic's partitions.
        options["minPartitions"] = str(min_partitions)
    return options


def customer_risk_to_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    checkpoint: str,
    hot_keys: Sequence[str] | Mapping[str, int] = (),
    risk_topic: str = RISK_TOPIC,
    change_topic: str = CHANGE_TOPIC,
    out_topic: str = PUBLISH_TOPIC,
    out_servers: str | None = None,
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
    min_partitions: int | None = None,
    once: bool = False,
    partitions: int | None = None,
    recount: bool = False,
) -> StreamingQuery:
    """The flagship against live topics: subscribe to both from their earliest
    offsets, join, publish keyed JSON to ``out_topic``. Offsets and join state
    live in ``checkpoint`` (shared storage); a restart resumes from it.
    ``once`` processes what is available now and stops (for scheduled runs).
    ``partitions`` sets the join's state partitions on the first start; size
    it for the state the topics will reach. Without ``hot_keys`` the first
    start counts the customers in what the risk topic holds by then, and later
    starts do so if told to ``recount``. Customers found or named at a later
    start are spread from then on."""
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    options = _live_options(max_offsets_per_trigger, min_partitions)
    risk = read_kafka(spark, bootstrap_servers, risk_topic, **options)
    changes = read_kafka(spark, bootstrap_servers, change_topic, **options)
    count = partitions or shuffle_partitions(spark)

    def counted() -> Mapping[str, int]:
        held = read_kafka(spark, bootstrap_servers, risk_topic, streaming=False)
        return hot_customers(held, partitions=count)

    hot = hot_keys or (counted() if recount else counted)
    messages = dealt_customer_risk_stream(risk, changes, checkpoint, hot, buckets=count)
    with join_state(spark, partitions):
        return write_kafka(messages, out_servers or bootstrap_servers, out_topic, checkpoint, available_now=once)


def change_payload_to_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    checkpoint: str,
    change_topic: str = CHANGE_TOPIC,
    out_topic: str = PAYLOAD_TOPIC,
    max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
    min_partitions: int | None = None,
    once: bool = False,
) -> StreamingQuery:
    """Republish each change message's decoded first member, unkeyed."""
    if not bootstrap_servers:
        raise ValueError("bootstrap_servers is required")
    options = _live_options(max_offsets_per_trigger, min_partitions)
    payloads = change_payload_stream(read_kafka(spark, bootstrap_servers, change_topic, **options))
    return write_kafka(payloads, bootstrap_servers, out_topic, checkpoint, available_now=once)


def log_folder_to_console(spark: SparkSession, folder: str) -> StreamingQuery:
    """Watch a log folder and print every line of every newly landed file."""
    return write_console(stream_lines(spark, folder))


def log_risk_to_table(
    spark: SparkSession, folder: str, table: str, checkpoint: str, once: bool = False
) -> StreamingQuery:
    """Watch a log folder and append the typed risk records of its INFO risk
    lines to a table that commits each batch once. ``once`` reads the files
    landed so far and stops; the next run resumes from the checkpoint."""
    stream = extract_log_risk(stream_lines(spark, folder, max_files_per_trigger=MAX_FILES_PER_TRIGGER))
    return write_table(stream, table, checkpoint, available_now=once)
