import datetime

from pyspark.sql import functions as F

from streamfeeds.functions import (
    as_text,
    decode_base64_text,
    first_element,
    json_fragment,
    json_object,
    parse_json,
    text_before,
)
from streamfeeds.operators.risk import risk_record
from streamfeeds.schemas import CHANGE_ENVELOPE


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_json_fragment_cuts_between_first_and_second_brace(spark):
    # Made-up log lines.
    df = _one_col(
        spark,
        [
            'INFO: Risk for customer: a@x {"customer":"a@x","score":1.5} with timestamp: 17',
            'INFO: Risk for customer: a@x {"customer":"a@x","device":{"id":1},"score":2}',
            "INFO: Risk for customer: a@x score unavailable",
            "ends with brace {",
            None,
        ],
    )
    got = [r[0] for r in df.select(json_fragment("v")).collect()]
    assert got == [
        '{"customer":"a@x","score":1.5} with timestamp: 17',
        '{"customer":"a@x","device":',
        None,
        "{",
        None,
    ]


def test_text_before_first_separator(spark):
    df = _one_col(spark, ["1961-04-17", "04/17/1961", "", "-1961", None])
    assert [r[0] for r in df.select(text_before("v", "-")).collect()] == ["1961", "04/17/1961", "", "", None]


def test_decode_base64_text_accepts_only_padded_base64(spark):
    # 'aGk=' is 'hi'; the others are malformed on purpose.
    df = _one_col(spark, ["aGk=", "YQ==", "", "a", "aG!k=", "YQ", "aG k=", "aGk=\n", "%%%%", None])
    got = [r[0] for r in df.select(decode_base64_text("v")).collect()]
    assert got == ["hi", "a", "", None, None, None, None, None, None, None]


def test_risk_event_parsing_keeps_values_as_declared(spark):
    # Made-up risk events; the last five are malformed on purpose.
    df = _one_col(
        spark,
        [
            '{"customer":"a@x","score":7.50,"riskDate":"2026-03-05T17:05:34.350Z"}',
            '{"customer":"a@x","score":7,"riskDate":"2026-03-05T23:30:00.000-08:00"}',
            '{"score":"7.50","customer":"a@x","riskDate":"2026-03-05"}',
            '{"customer":"a@x","score":-3.0,"riskDate":"bad"}',
            '{"Customer":"a@x","score":null,"riskDate":""}',
            '{"customer":"\\u00e9@x","score":1.5,"extra":{"n":1}}',
            '{"customer":"a@x","score":1.5,"riskDa',
            "not json",
            "",
            None,
        ],
    )
    got = [tuple(r) for r in df.select(F.inline(risk_record(F.col("v")))).collect()]
    d = datetime.date(2026, 3, 5)
    assert got == [
        ("a@x", "7.5", d),
        ("a@x", "7", d),
        ("a@x", "7.50", d),
        ("a@x", "-3.0", None),
        (None, None, None),
        ("é@x", "1.5", None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_first_element_of_empty_or_missing_entries_is_null(spark):
    # Made-up change envelopes.
    df = _one_col(
        spark,
        [
            '{"key":"Q3VzdG9tZXI=","zSetEntries":[{"element":"aGk=","score":1.0},{"element":"YQ==","score":2.0}]}',
            '{"key":"Q3VzdG9tZXI=","zSetEntries":[]}',
            '{"key":"Q3VzdG9tZXI="}',
        ],
    )
    env = df.select(parse_json("v", CHANGE_ENVELOPE).alias("e"))
    assert [r[0] for r in env.select(first_element("e.zSetEntries")).collect()] == ["aGk=", None, None]


def test_as_text_and_json_object(spark):
    df = spark.createDataFrame([(bytearray(b"caf\xc3\xa9"), "a", None), (None, "b", "2")], "b binary, x string, y string")
    got = [tuple(r) for r in df.select(as_text("b"), json_object("x", "y")).collect()]
    assert got == [("café", '{"x":"a"}'), (None, '{"x":"b","y":"2"}')]


def test_functions_accept_column_objects(spark):
    df = _one_col(spark, ["x{y"])
    assert df.select(json_fragment(F.col("v"))).first()[0] == "{y"
