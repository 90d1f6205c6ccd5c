"""Risk episodes against plain Python, on events made up for these tests."""

import collections
import datetime
import json
import random

from streamfeeds.plans import customers
from streamfeeds.schemas import TOPIC_MESSAGE
from tests import compare

START = datetime.datetime(2026, 3, 2)
HOUR = datetime.timedelta(hours=1)


def _episodes(sent):
    """``sent`` has (time sent, customer, instant, score), in any order."""
    first = {}
    for at, *event in sent:
        first[tuple(event)] = min(at, first.get(tuple(event), at))
    of = collections.defaultdict(list)
    for (who, instant, score), at in first.items():
        if who and instant and at - instant <= 72 * HOUR:
            of[who].append((instant, score))
    found = []
    for who, events in of.items():
        events.sort()
        run = []
        for event in [*events, None]:
            if run and (event is None or event[0] - run[-1][0] > 6 * HOUR):
                scores = [score for _, score in run]
                found.append((who, run[0][0], run[-1][0], len(run), min(scores), max(scores)))
                run = []
            run.append(event)
    return found


def _land(spark, folder, events, first_offset):
    rows = []
    for i, (at, who, instant, score) in enumerate(events):
        body = {"customer": who, "score": score, "riskDate": instant and instant.isoformat(timespec="milliseconds") + "Z"}
        rows.append((None, bytearray(json.dumps(body).encode()), "risk-events", 0, first_offset + i, at, 0))
    spark.createDataFrame(rows, TOPIC_MESSAGE).coalesce(1).write.mode("append").parquet(f"{folder}/risk_topic.parquet")


def test_late_events_extend_and_link_episodes(spark, tmp_path):
    rng = random.Random(12)
    sent = []
    for i in range(1_500):
        at = START + HOUR * (i / 5)
        late = rng.choice([0, 0, 0, 0, 5, 30, 71, 80])
        instant = (at - late * HOUR).replace(microsecond=0)
        sent.append((at, f"c{rng.randrange(12)}", instant, rng.randrange(-9, 9) / 2))
    sent += [(START, "edge", START, 1.0), (START, "edge", START + 6 * HOUR, 2.0), (START, "edge", START + 12 * HOUR + HOUR / 3600, 3.0)]
    sent += [(at + 10 * HOUR, *event) for at, *event in sent[::9]]  # sent again
    sent += [(START, None, START, 1.0), (START, "never", None, 1.0)]
    sent.sort(key=lambda row: row[0])
    runs = 4
    for i in range(runs):
        part = sent[i * len(sent) // runs : (i + 1) * len(sent) // runs]
        rng.shuffle(part[:3])
        _land(spark, tmp_path, part, i * 10_000)
        found = customers.customer_risk_episodes(spark, str(tmp_path), folder=str(tmp_path / "job"))
    want = _episodes(sent)
    assert any(row[3] > 3 for row in want)
    assert compare.diff([tuple(r) for r in found.collect()], want) == ""
    assert spark.read.parquet(str(tmp_path / "job" / "closed")).count() > 0
