"""Summaries of the topics, on messages made up for these tests and by plain Python on stored ones."""

import base64
import collections
import datetime
import json

import pytest

from streamfeeds.plans import summaries
from streamfeeds.schemas import TOPIC_MESSAGE


def _land(spark, folder, name, bodies, keys=None):
    start = datetime.datetime(2026, 3, 2)
    rows = [
        (keys and keys[i], None if b is None else bytearray(b), name, i % 2, i, start + datetime.timedelta(minutes=i), 0)
        for i, b in enumerate(bodies)
    ]
    spark.createDataFrame(rows, TOPIC_MESSAGE).write.parquet(f"{folder}/{name}.parquet")


def _write(member, key="Customer"):
    element = base64.b64encode(member if isinstance(member, bytes) else json.dumps(member).encode()).decode()
    return json.dumps({"key": base64.b64encode(key.encode()).decode(), "zSetEntries": [{"element": element}]}).encode()


def test_quarantine_tells_the_first_fault(spark, tmp_path):
    good = b' {"customer":null}\n'
    _land(spark, tmp_path, "risk_topic", [good, None, b"", b"not json", b"[1]", b'{"a":1} x', b'{"a":1},{"a":2}', b'{"a":"\xff"}'])
    entry = b'{"zSetEntries":[{"element":%s}]}'
    changes = [_write({}), b"x", b"{}", b'{"zSetEntries":[]}', entry % b"5", entry % b'"a"', entry % b'"e30="', _write(b"{")]
    _land(spark, tmp_path, "change_topic", changes)
    found = {(r.feed, r.offset): r.reason for r in summaries.feed_quarantine(spark, str(tmp_path)).collect()}
    assert found == {
        **{("risk", i): "no value" for i in (1, 2)},
        **{("risk", i): "not json" for i in (3, 4, 5, 6, 7)},
        ("change", 1): "not json",
        **{("change", i): "no member" for i in (2, 3, 4)},
        ("change", 5): "bad base64",
        ("change", 7): "bad member",
    }


def test_current_risk_takes_the_latest_instant(spark, tmp_path):
    risk = lambda who, score, at: json.dumps({"customer": who, "score": score, "riskDate": at}).encode()
    _land(
        spark,
        tmp_path,
        "risk_topic",
        [
            risk("a", 1, "2026-03-05T23:00:00-08:00"),
            risk("a", 2, "2026-03-06T01:00:00Z"),
            risk("a", 3, "2026-03-07"),
            risk("b", "high", None),
            risk("b", 4.5, "bad"),
            risk("none", 1, None),
            risk("a", None, "2026-04-01T00:00:00Z"),
        ],
    )
    years = [("a", "1961-01-01"), ("b", ""), ("a", "1962-01-01")]
    _land(spark, tmp_path, "change_topic", [_write({"email": e, "birthDay": d}) for e, d in years])
    found = {r.customer: (r.score, r.scored_at, r.birthYear) for r in summaries.customer_current_risk(spark, str(tmp_path)).collect()}
    assert set(found) == {"a", "b"}
    assert (found["a"][0], found["a"][2]) == ("1", "1962") and found["b"] == ("4.5", None, "")
    groups = {r.birthYear: (r.customers, r.mean_score) for r in summaries.risk_by_birth_year(spark, str(tmp_path)).collect()}
    assert groups == {"1962": (1, 1.0), "": (1, 4.5)}


def test_steps_count_equal_sessions_once(spark, tmp_path):
    session = {"customer": "a", "totalSteps": 30, "testTime": 1000, "stopTime": 1_772_409_606_196}
    rows = [session, session, {"customer": "a", "totalSteps": "9", "testTime": 1.5}, {"customer": 5}, {"customer": "b"}]
    _land(spark, tmp_path, "change_topic", [*(_write(r, "StepSession") for r in rows), _write(session)])
    found = {r.customer: tuple(r)[1:4] + (r.last_stop is None,) for r in summaries.customer_step_activity(spark, str(tmp_path)).collect()}
    assert found == {"a": (2, 30, 1000, False), "b": (1, 0, 0, True)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_summary_of_stored_events(spark, data_root, folder):
    from streamfeeds.operators import decode_risk_events
    from streamfeeds.plans.topics import risk_messages

    seen, days = set(), collections.defaultdict(list)
    messages = risk_messages(spark, f"{data_root}/{folder}").withColumnRenamed("value", "body")
    for r in decode_risk_events(messages, col="body", keep=("key", "body")).collect():
        if (r.key, r.body) not in seen and r.riskDate:
            days[r.riskDate].append(r)
        seen.add((r.key, r.body))
    found = {r.riskDate: (r.events, r.customers) for r in summaries.daily_risk_summary(spark, f"{data_root}/{folder}").collect()}
    assert found == {day: (len(rows), len({r.customer for r in rows} - {None})) for day, rows in days.items()}
