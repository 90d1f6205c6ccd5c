"""Messages that their publisher repeated, made up for this test."""

import datetime

from streamfeeds.plans.streams import each_message_once
from streamfeeds.streaming import run_to_table


def test_repeated_messages_come_once_across_a_restart(spark, tmp_path):
    start = datetime.datetime(2026, 3, 2)
    schema = "id long, key string, value string, timestamp timestamp"
    rows = [(i, "a", "same text", start + datetime.timedelta(minutes=i)) for i in range(60)]
    again = [(*row[:3], row[3] + datetime.timedelta(minutes=55)) for row in rows[20:40] * 2]
    for part in (rows[:30], rows[30:] + again, again):
        spark.createDataFrame(part, schema).write.mode("append").parquet(str(tmp_path / "topic"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "topic"))
        found = run_to_table(spark, each_message_once(stream, "2 hours"), "once", folder=str(tmp_path / "job"))
    assert sorted(r.id for r in found.collect()) == list(range(60))
