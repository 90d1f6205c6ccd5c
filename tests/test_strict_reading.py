"""Messages in unusual forms, all made up for these tests."""

import base64
import datetime

import pytest

from streamfeeds.operators.faults import faulty_messages
from streamfeeds.operators import customer_records, decode_risk_events, extract_log_risk, parse_envelopes


def _messages(spark, *texts):
    return spark.createDataFrame([(bytearray(t.encode()),) for t in texts], "value binary")


@pytest.mark.parametrize(
    ("written", "read"),
    [("0.0005", "0.0005"), ("12345678.5", "12345678.5"), ("7.50", "7.5"), ("7", "7"), ('"1.0E7"', "1.0E7"), ("null", None),
     ("1e-20", "0.00000000000000000001"), ("-1.23456789e-12", "-0.00000000000123456789"), ("1e30", "1" + "0" * 30 + ".0"),
     ("123456789.125", "123456789.125"), ("1.5e7", "15000000.0"), ("0.0", "0.0"), ('"1.5E-9"', "1.5E-9")],
)
def test_scores_have_their_shortest_decimal_form(spark, written, read):
    text = '{"customer":"a","score":%s}' % written
    assert decode_risk_events(_messages(spark, text)).first().score == read


@pytest.mark.parametrize("text", ["{'customer':'a'}", '{"customer":"a"} x', '{"customer":"a"} {"x":1}', '{"customer":"a"}] x', '{"customer":"a"},{"customer":"b"}', '{"customer":"a"}}', '{"customer":"a"', "[1]", ""])
def test_only_a_whole_object_is_decoded(spark, text):
    assert tuple(decode_risk_events(_messages(spark, text)).first()) == (None, None, None)


def test_log_lines_may_go_on_after_the_object(spark):
    line = 'INFO: Risk for customer: a {"customer":"a","score":1} with timestamp: 5'
    assert extract_log_risk(spark.createDataFrame([(line,)], "value string")).first().customer == "a"


@pytest.mark.parametrize(
    ("written", "day"),
    [("2026-03-05Z", 5), ("2026-03-05+01:00", 5), ("2026-03-05T23:30:00-08:00", 5), ("2026", None), (" 2026-03-05", None), ("2026-13-05", None)],
)
def test_dates_are_the_leading_date(spark, written, day):
    found = decode_risk_events(_messages(spark, '{"riskDate":"%s"}' % written)).first().riskDate
    assert found == (day and datetime.date(2026, 3, day))


def test_a_bad_later_entry_leaves_the_first_one(spark):
    member = base64.b64encode(b'{"email":"a@x","birthDay":"1961-04-17"}').decode()
    messages = _messages(spark, '{"key":"k","zSetEntries":[{"element":"%s"},"x"]}' % member)
    assert parse_envelopes(messages).first().n_entries == 2
    assert customer_records(messages).first().email == "a@x"


def test_sound_and_unsound_objects(spark):
    sound = ['{"a":1}', ' {"a":[{}]}\n', "{}", '{"a":1,"a":2}']
    unsound = ['{"a":1}] junk', '{"a":1}{"a":1}', '{"a":1},{"_end":"1"}]', "[{}]", "null", '"a"', "5", "", '{"a":NaN}', '{"a":01}']
    found = faulty_messages(_messages(spark, *sound, *unsound).selectExpr("*", "'t' topic", "0 partition", "0L offset"), "risk")
    assert sorted(bytes(r.value).decode() for r in found.collect()) == sorted(unsound)
