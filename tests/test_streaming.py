"""Streams over files we write: batch parity, restart on one checkpoint, sink options."""

import base64
import json
from collections import Counter

import pytest

from streamfeeds.operators import customer_birth_years, decode_risk_events, enrich, to_messages
from streamfeeds.plans.streams import customer_risk_stream
from streamfeeds.schemas import TOPIC_MESSAGE
from streamfeeds.sources import read_kafka, read_topic_table, stream_lines, stream_topic_table
from streamfeeds.streaming import join_state, run_to_table, write_kafka


def _risk(customer, score):
    return json.dumps({"customer": customer, "score": score, "riskDate": "2026-03-02T00:00:00.000Z"})


def _profile(email, birthday):
    member = json.dumps({"customerName": "N", "email": email, "birthDay": birthday})
    element = base64.b64encode(member.encode()).decode()
    return json.dumps({"key": "Q3VzdG9tZXI=", "zSetEntries": [{"element": element, "score": 1.0}]})


def _write_topic(spark, folder, bodies, start_offset=0):
    rows = [
        (None, None if b is None else bytearray(b.encode()), "t", 0, start_offset + i, None, 0)
        for i, b in enumerate(bodies)
    ]
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def _batch_messages(spark, risk_dir, change_dir):
    events = decode_risk_events(read_topic_table(spark, risk_dir), ("customer", "score"))
    years = customer_birth_years(read_topic_table(spark, change_dir))
    return to_messages(enrich(events, years), key="customer")


def test_publish_survives_a_restart_without_loss_or_repeats(spark, tmp_path):
    # Made-up risk events and profiles; one message is not JSON, one is null.
    risk_dir, change_dir, job_dir = str(tmp_path / "risk"), str(tmp_path / "change"), str(tmp_path / "job")
    _write_topic(spark, risk_dir, [_risk("a@x", 1.5), _risk("a@x", 2), "not json", None, _risk("b@x", 3.25)])
    _write_topic(spark, change_dir, [_profile("a@x", "1961-04-17"), _profile("c@x", "1970-01-01")])

    def run():
        stream = customer_risk_stream(
            stream_topic_table(spark, risk_dir), stream_topic_table(spark, change_dir), hot_keys=["a@x"]
        )
        return run_to_table(spark, stream, "publish", folder=job_dir)

    first = Counter(tuple(r) for r in run().collect())
    assert sum(first.values()) == 2

    # After the stop: a profile for an event already read, a repeated profile
    # write, and an event for a profile already read.
    _write_topic(spark, change_dir, [_profile("b@x", "1980-02-02"), _profile("a@x", "1961-04-17")], 2)
    _write_topic(spark, risk_dir, [_risk("c@x", -1.0)], 5)
    after = Counter(tuple(r) for r in run().collect())

    expected = Counter(tuple(r) for r in _batch_messages(spark, risk_dir, change_dir).collect())
    assert after == expected
    assert sum(after.values()) == 2 * 2 + 1 + 1


def test_stream_and_batch_decode_agree(spark, tmp_path):
    # Made-up risk messages, one empty and one null.
    folder = str(tmp_path / "risk")
    _write_topic(spark, folder, [_risk("a@x", 7.5), "", None])
    _write_topic(spark, folder, [_risk("b@x", "7.50")], 3)
    streamed = run_to_table(spark, decode_risk_events(stream_topic_table(spark, folder)), "parity")
    batch = decode_risk_events(read_topic_table(spark, folder))
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_log_folder_stream_reads_new_files_once(spark, tmp_path):
    # Made-up log files.
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "app-1.log").write_text("INFO: one\n\nINFO: three")
    job = str(tmp_path / "job")
    first = run_to_table(spark, stream_lines(spark, str(folder)), "logs", folder=job)
    assert sorted(r[0] for r in first.collect()) == ["", "INFO: one", "INFO: three"]
    (folder / "app-2.log").write_text("INFO: four\n")
    second = run_to_table(spark, stream_lines(spark, str(folder)), "logs", folder=job)
    assert sorted(r[0] for r in second.collect()) == ["", "INFO: four", "INFO: one", "INFO: three"]


def test_topic_adapters_require_brokers(spark):
    with pytest.raises(ValueError):
        read_kafka(spark, "", "risk-events")
    df = spark.createDataFrame([("k", "v")], "key string, value string")
    with pytest.raises(ValueError):
        write_kafka(df, "", "customer-risk", "/unused")
    with pytest.raises(ValueError):
        write_kafka(df.select("key"), "broker:9092", "customer-risk", "/unused")


@pytest.mark.parametrize(
    "transform",
    ["message_text", "decode_change_feed", "customer_records", "customer_birth_years", "parse_envelopes"],
)
def test_change_and_text_transforms_agree_in_batch_and_stream(spark, tmp_path, transform):
    import streamfeeds.operators as ops

    folder = str(tmp_path / "changes")
    # Made-up change messages, spread over three files.
    _write_topic(spark, folder, [_profile("a@x", "1961-04-17"), "not json", None])
    _write_topic(spark, folder, [_profile("b@x", "04/17/1961"), json.dumps({"key": "Q3VzdG9tZXI=", "zSetEntries": []})], 3)
    _write_topic(spark, folder, [_profile(None, "1970-01-01"), _profile("a@x", "1961-04-17")], 5)
    fn = getattr(ops, transform)
    streamed = run_to_table(spark, fn(stream_topic_table(spark, folder, max_files_per_trigger=1)), transform)
    batch = fn(read_topic_table(spark, folder))
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_log_lines_agree_in_batch_and_stream(spark, tmp_path):
    from streamfeeds.operators import extract_log_risk
    from streamfeeds.sources import read_lines

    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.log").write_text(
        'INFO: Risk for customer: a@x {"customer":"a@x","score":7.50,"riskDate":"2026-03-05"}\n'
        "INFO: Risk for customer: b@x score unavailable\n\n"
    )
    (folder / "b.log").write_text('DEBUG: Risk for customer: c@x {"customer":"c@x"}\n')
    streamed = run_to_table(spark, extract_log_risk(stream_lines(spark, str(folder))), "log_parity")
    batch = extract_log_risk(read_lines(spark, str(folder)))
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))
    assert streamed.count() == 2


def test_live_topic_jobs_require_brokers(spark):
    from streamfeeds.plans.streams import change_payload_to_kafka, customer_risk_to_kafka

    with pytest.raises(ValueError):
        customer_risk_to_kafka(spark, "", "/unused")
    with pytest.raises(ValueError):
        change_payload_to_kafka(spark, "", "/unused")


def test_log_folder_job_appends_typed_records(spark, tmp_path):
    from streamfeeds.plans.streams import log_risk_to_table

    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.log").write_text('INFO: Risk for customer: a@x {"customer":"a@x","score":-3.0}\nINFO: other\n')
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    query = log_risk_to_table(spark, str(folder), table, checkpoint)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [("a@x", "-3.0", None)]


def test_work_folders_live_under_the_session_checkpoint_folder(spark):
    from streamfeeds.session import checkpoint_root, shared_dir

    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = shared_dir(spark, "job"), shared_dir(spark, "job")
    assert a.startswith(root.rstrip("/") + "/job-") and a != b


def test_live_publish_job_wiring(spark, tmp_path, monkeypatch):
    import streamfeeds.plans.streams as streams
    from streamfeeds.streaming import write_table

    risk_dir, change_dir = str(tmp_path / "risk"), str(tmp_path / "change")
    _write_topic(spark, risk_dir, [_risk("a@x", 1.5), _risk("b@x", 2), None])
    _write_topic(spark, change_dir, [_profile("a@x", "1961-04-17"), _profile("a@x", "1962-01-01")])
    folders = {"risk-events": risk_dir, "sorted-set-changes": change_dir}
    calls = []

    def fake_read(spark_, servers, topic, **options):
        calls.append(("read", servers, topic, options))
        return stream_topic_table(spark_, folders[topic])

    def fake_write(messages, servers, topic, checkpoint, available_now=False):
        calls.append(("write", servers, topic, tuple(messages.columns), available_now))
        return write_table(messages, str(tmp_path / "out"), checkpoint, available_now=True)

    monkeypatch.setattr(streams, "read_kafka", fake_read)
    monkeypatch.setattr(streams, "write_kafka", fake_write)
    query = streams.customer_risk_to_kafka(spark, "b1:9092", str(tmp_path / "chk"), hot_keys=["a@x"], min_partitions=8)
    query.awaitTermination()

    out = sorted((r.key, r.value) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert out == [
        ("a@x", '{"customer":"a@x","score":"1.5","email":"a@x","birthYear":"1961"}'),
        ("a@x", '{"customer":"a@x","score":"1.5","email":"a@x","birthYear":"1962"}'),
    ]
    reads = [c for c in calls if c[0] == "read"]
    assert {c[2] for c in reads} == {"risk-events", "sorted-set-changes"}
    assert all(c[1] == "b1:9092" and c[3] == {"maxOffsetsPerTrigger": "20000000", "minPartitions": "8"} for c in reads)
    assert ("write", "b1:9092", "customer-risk", ("key", "value"), False) in calls


def test_streams_read_table_folders_named_like_files(spark, tmp_path):
    from streamfeeds.sources import stream_line_table

    # A table written by Spark is a folder, here named like a single file.
    folder = str(tmp_path / "app_log_lines.parquet")
    spark.createDataFrame([("a",), ("",), ("b",)], "value string").write.parquet(folder)
    topic = str(tmp_path / "risk_topic.parquet")
    _write_topic(spark, topic, [_risk("a@x", 1.0)])
    lines = run_to_table(spark, stream_line_table(spark, folder), "lines")
    assert sorted(r[0] for r in lines.collect()) == ["", "a", "b"]
    events = run_to_table(spark, decode_risk_events(stream_topic_table(spark, topic)), "events")
    assert [tuple(r)[:2] for r in events.collect()] == [("a@x", "1.0")]


def test_publish_restart_on_rocksdb_state(spark, tmp_path):
    with join_state(spark):
        test_publish_survives_a_restart_without_loss_or_repeats(spark, tmp_path)


def test_publish_job_keeps_its_state_in_rocksdb(spark, data_root):
    import glob

    from streamfeeds.plans.streams import customer_risk_publish

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    customer_risk_publish(spark, f"{data_root}/sf0.001", partitions=2)
    assert spark.conf.get(key, None) == before
    jobs = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/customer_risk_publish-*/checkpoint/offsets/0")
    assert jobs and all("RocksDBStateStoreProvider" in open(path).read() for path in jobs)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_every_spelling_of_a_path_streams_the_same_rows(spark, tmp_path, scheme):
    from streamfeeds.streaming import deal_keys

    _write_topic(spark, str(tmp_path / "risk"), [_risk("a@x", 1.5), _risk("b@x", 2)])
    events = decode_risk_events(stream_topic_table(spark, f"{scheme}{tmp_path}/risk"))
    assert run_to_table(spark, events, "spelling").count() == 2
    for _ in range(2):
        assert deal_keys(spark, f"{scheme}{tmp_path}/chk", {"a@x": 4}, events.schema).buckets == {"a@x": 4}


class _Recorder:
    """Stands in for Spark's reader or writer and keeps what it is told."""

    def __init__(self):
        self.told = {}

    def __getattr__(self, name):
        def tell(*args, **kwargs):
            self.told.update({args[0]: args[1]} if name == "option" else {name: args or kwargs})
            return self

        return tell


@pytest.mark.parametrize("streaming", [True, False])
def test_topics_are_read_from_the_first_offset(streaming):
    reader = _Recorder()
    session = type("Session", (), {"readStream" if streaming else "read": reader})
    read_kafka(session, "b1:9092", "risk-events", streaming=streaming, minPartitions="8")
    assert reader.told == {
        "format": ("kafka",),
        "kafka.bootstrap.servers": "b1:9092",
        "subscribe": "risk-events",
        "startingOffsets": "earliest",
        "minPartitions": "8",
        "load": {},
    }


def test_topics_are_written_with_a_checkpoint():
    writer = _Recorder()
    messages = type("Messages", (), {"columns": ["key", "value"], "writeStream": writer})
    write_kafka(messages, "b1:9092", "customer-risk", "/chk", available_now=True)
    assert writer.told == {
        "outputMode": ("append",),
        "format": ("kafka",),
        "kafka.bootstrap.servers": "b1:9092",
        "topic": "customer-risk",
        "checkpointLocation": "/chk",
        "trigger": {"availableNow": True},
        "start": {},
    }


def test_state_partitions_are_fixed_at_start_and_the_session_is_restored(spark, tmp_path):
    import glob

    risk_dir, change_dir = str(tmp_path / "risk"), str(tmp_path / "change")
    _write_topic(spark, risk_dir, [_risk("a@x", 1.5)])
    _write_topic(spark, change_dir, [_profile("a@x", "1961-04-17")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = customer_risk_stream(stream_topic_table(spark, risk_dir), stream_topic_table(spark, change_dir))
    with join_state(spark, 3):
        out = run_to_table(spark, stream, "partitions", folder=str(tmp_path / "job"))
    assert out.count() == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = glob.glob(str(tmp_path / "job" / "checkpoint" / "state" / "0" / "*"))
    assert sorted(p.rsplit("/", 1)[1] for p in state if p.rsplit("/", 1)[1].isdigit()) == ["0", "1", "2"]


def test_sql_over_the_decoded_risk_view_ignores_name_case(spark, tmp_path):
    folder = str(tmp_path / "risk")
    # Made-up events; the second spells the field with a capital letter.
    _write_topic(spark, folder, [_risk("a@x", 7.5), json.dumps({"Customer": "b@x", "score": 1})])
    decode_risk_events(stream_topic_table(spark, folder)).createOrReplaceTempView("CustomerRisk")
    stream = spark.sql("SELECT CUSTOMER, Score FROM customerrisk")
    rows = Counter(tuple(r) for r in run_to_table(spark, stream, "view").collect())
    assert rows == Counter([(None, "1"), ("a@x", "7.5")])


def test_live_job_takes_other_hot_customers_at_a_restart(spark, tmp_path, monkeypatch):
    import streamfeeds.plans.streams as streams
    from streamfeeds.streaming import write_table

    # Events after the restart are spread and still meet profiles stored before it.
    risk_dir, change_dir, out = str(tmp_path / "risk"), str(tmp_path / "change"), str(tmp_path / "out")
    folders = {"risk-events": risk_dir, "sorted-set-changes": change_dir}
    monkeypatch.setattr(streams, "read_kafka", lambda s, b, topic, **o: stream_topic_table(s, folders[topic]))
    monkeypatch.setattr(
        streams, "write_kafka", lambda m, b, t, c, available_now=False: write_table(m, out, c, available_now=True)
    )
    job = str(tmp_path / "job")
    _write_topic(spark, change_dir, [_profile("a@x", "1961-04-17"), _profile("a@x", "1962-01-01")])
    _write_topic(spark, risk_dir, [_risk("a@x", 1.0)])
    streams.customer_risk_to_kafka(spark, "b:9092", job, hot_keys={"b@x": 3}).awaitTermination()
    _write_topic(spark, risk_dir, [_risk("a@x", float(i)) for i in range(2, 12)], 1)
    streams.customer_risk_to_kafka(spark, "b:9092", job, hot_keys={"a@x": 5}).awaitTermination()
    assert spark.read.parquet(out).count() == 11 * 2


def test_folder_check_through_the_file_system_api(spark, tmp_path):
    from streamfeeds.sources.tables import is_folder

    uri = "file://" + str(tmp_path)
    assert is_folder(spark, uri)
    assert not is_folder(spark, uri + "/missing")
    assert not is_folder(spark, str(tmp_path / "missing"))


def test_live_republish_job_wiring(spark, tmp_path, monkeypatch):
    import streamfeeds.plans.streams as streams
    from streamfeeds.streaming import write_table

    change_dir, out = str(tmp_path / "change"), str(tmp_path / "out")
    # Made-up change messages; one member is not valid base64.
    bad = json.dumps({"key": "Q3VzdG9tZXI=", "zSetEntries": [{"element": "a", "score": 1.0}]})
    _write_topic(spark, change_dir, [_profile("a@x", "1961-04-17"), bad, None])
    calls = []

    def fake_read(spark_, servers, topic, **options):
        calls.append(("read", topic))
        return stream_topic_table(spark_, change_dir)

    def fake_write(messages, servers, topic, checkpoint, available_now=False):
        calls.append(("write", topic, tuple(messages.columns), available_now))
        return write_table(messages, out, checkpoint, available_now=True)

    monkeypatch.setattr(streams, "read_kafka", fake_read)
    monkeypatch.setattr(streams, "write_kafka", fake_write)
    streams.change_payload_to_kafka(spark, "b:9092", str(tmp_path / "chk"), once=True).awaitTermination()
    values = [r.value for r in spark.read.parquet(out).collect()]
    assert sorted(v is None for v in values) == [False, True, True]
    assert json.loads(next(v for v in values if v))["email"] == "a@x"
    assert calls == [("read", "sorted-set-changes"), ("write", "test-output", ("value",), True)]
