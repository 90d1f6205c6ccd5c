import base64
import json

from streamfeeds.operators import (
    count_matches,
    customer_birth_years,
    customer_records,
    decode_change_feed,
    decode_risk_events,
    enrich,
    extract_log_risk,
    frequent_keys,
    matching_lines,
    parse_envelopes,
    risk_json_text,
    split_lines,
    to_messages,
)


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def _messages(spark, bodies):
    rows = [(None if b is None else bytearray(b.encode("utf-8")),) for b in bodies]
    return spark.createDataFrame(rows, "value binary")


def _b64(obj) -> str:
    text = obj if isinstance(obj, str) else json.dumps(obj)
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def _envelope(*members, key="Q3VzdG9tZXI=") -> str:
    entries = [{"element": m, "score": 1772409606196.0} for m in members]
    return json.dumps({"key": key, "existType": "NONE", "ch": False, "incr": False, "zSetEntries": entries})


def test_count_matches_counts_lines_not_occurrences(spark):
    # Five lines, one blank, four holding 'a' and none holding 'b'.
    lines = _lines(spark, ["Hello a fine day", "a banana", "", "thanks,", "have a great weekend!"])
    lines = lines.where("value != 'a banana'").union(_lines(spark, ["a banana"]))
    got = count_matches(lines, {"with_a": "a", "with_b": "b", "with_A": "A", "with_dot": "."}).first()
    assert got.asDict() == {"with_a": 4, "with_b": 1, "with_A": 0, "with_dot": 0}


def test_count_matches_on_empty_input_is_zero(spark):
    got = count_matches(_lines(spark, []), {"n": "a"}).collect()
    assert [tuple(r) for r in got] == [(0,)]


def test_matching_lines_keeps_lines_unchanged_and_repeated(spark):
    lines = _lines(
        spark,
        [
            " 2026-03-02 10:15:22,123 INFO: Risk for customer: x {}\t",
            "DEBUG: Risk for customer: y",
            "DEBUG: Risk for customer: y",
            "info: risk for customer: z",
            "ERROR: Could not compute risk for customer: z",
        ],
    )
    got = [r[0] for r in matching_lines(lines, "Risk for customer").collect()]
    assert got == [
        " 2026-03-02 10:15:22,123 INFO: Risk for customer: x {}\t",
        "DEBUG: Risk for customer: y",
        "DEBUG: Risk for customer: y",
    ]


def test_split_lines_keeps_empty_last_line_and_carriage_returns(spark):
    docs = spark.createDataFrame([(1, "a\nb\r\n"), (2, None), (3, "")], "doc_id int, text string")
    assert sorted(r[0] for r in split_lines(docs).collect()) == ["", "", "a", "b\r"]


def test_extract_log_risk(spark):
    # Made-up log lines, some without JSON or with a nested payload.
    lines = _lines(
        spark,
        [
            'INFO: Risk for customer: a@x {"customer":"a@x","score":4.50,"riskDate":"2026-03-02T00:03:24.701Z"}'
            " with timestamp: 1772414",
            'DEBUG: Risk for customer: a@x {"customer":"a@x","score":1.0}',
            "INFO: Risk for customer: b@x score unavailable",
            'INFO: Risk for customer: c@x {"customer":"c@x","device":{"id":1},"score":2.0}',
            'info: risk for customer: d@x {"customer":"d@x"}',
            "",
        ],
    )
    got = [tuple(r) for r in extract_log_risk(lines).collect()]
    assert [g[:2] for g in got] == [("a@x", "4.5"), (None, None), (None, None)]
    assert str(got[0][2]) == "2026-03-02"
    assert risk_json_text(lines).count() == 3


def test_decode_risk_events_keeps_rows_of_nulls(spark):
    # Made-up messages; all but the first are empty or corrupted on purpose.
    msgs = _messages(spark, ['{"customer":"a@x","score":7.50}', None, "", "not json", '{"customer":"a@x"'])
    got = [tuple(r) for r in decode_risk_events(msgs, ("customer", "score")).collect()]
    assert got == [("a@x", "7.5")] + [(None, None)] * 4


def test_change_feed_decoding_and_birth_years(spark):
    # Made-up change messages and customers; several are corrupted on purpose
    # (invalid base64, missing or empty entries, text that is not JSON).
    bodies = [
        _envelope(_b64({"customerName": "A", "email": "a@x", "phone": "1", "birthDay": "1961-04-17"})),
        _envelope(_b64({"email": "b@x", "birthday": "1962-01-01"})),
        _envelope(_b64({"birthDay": "04/17/1961", "email": "c@x"}), _b64({"birthDay": "1900-01-01", "email": "z@x"})),
        _envelope(_b64({"birthDay": "", "email": ""})),
        _envelope(_b64({"startTime": 1, "stopTime": 2, "testTime": 3, "totalSteps": 4, "customer": "a@x"}),
                  key="U3RlcFNlc3Npb24="),
        _envelope("a"),
        _envelope("aG!k="),
        json.dumps({"key": "Q3VzdG9tZXI=", "zSetEntries": []}),
        json.dumps({"key": "Q3VzdG9tZXI="}),
        "not json",
        None,
        _envelope(_b64({"birthDay": "1961-04-17", "email": "A@X "})),
    ]
    msgs = _messages(spark, bodies)
    decoded = [tuple(r) for r in decode_change_feed(msgs).collect()]
    assert decoded[0][0] == "Q3VzdG9tZXI=" and json.loads(decoded[0][1])["email"] == "a@x"
    assert [d[1] for d in decoded[5:11]] == [None] * 6
    assert decoded[9] == (None, None)

    records = [tuple(r) for r in customer_records(msgs).collect()]
    assert records[1] == (None, "b@x")
    assert records[4] == (None, None)

    years = sorted(tuple(r) for r in customer_birth_years(msgs).collect())
    assert years == sorted([("a@x", "1961"), ("c@x", "04/17/1961"), ("", ""), ("A@X ", "1961")])

    env = [tuple(r) for r in parse_envelopes(msgs).collect()]
    assert env[0][:7] == ("Q3VzdG9tZXI=", None, None, None, "NONE", "false", False)
    assert [e[7] for e in env] == [1, 1, 2, 1, 1, 1, 1, 0, None, None, None, 1]


def test_enrich_multiplies_and_never_matches_null_or_other_case(spark):
    # Made-up events and profiles.
    events = spark.createDataFrame(
        [("a@x", "1.0"), ("a@x", "2.0"), ("A@x", "3.0"), (None, "4.0"), ("b@x", None)], "customer string, score string"
    )
    years = spark.createDataFrame(
        [("a@x", "1961"), ("a@x", "1962"), ("a@x", "1961"), (None, "1900"), ("b@x", "1970")], "email string, birthYear string"
    )
    got = sorted(tuple(r) for r in enrich(events, years).collect())
    assert len(got) == 7
    assert got[-1] == ("b@x", None, "b@x", "1970")
    assert enrich(events, years).columns == ["customer", "score", "email", "birthYear"]


def test_salted_enrich_equals_plain_join(spark):
    # One hot customer holds most events; salting must not change the pairs.
    events = spark.createDataFrame(
        [("hot@x", str(i % 7)) for i in range(300)] + [("c@x", "1"), ("d@x", None), (None, "2")],
        "customer string, score string",
    )
    years = spark.createDataFrame(
        [("hot@x", "1990"), ("hot@x", "1991"), ("hot@x", "1991"), ("c@x", "1980"), (None, "1")],
        "email string, birthYear string",
    )
    hot = frequent_keys(events, "customer", 0.5)
    assert hot == {"hot@x": 300}
    plain = sorted(tuple(r) for r in enrich(events, years).collect())
    salted = sorted(tuple(r) for r in enrich(events, years, hot_keys=hot, salt_buckets=8).collect())
    assert salted == plain and len(plain) == 901
    both = enrich(events, years, hot_keys=hot, hot_profile_keys=["c@x", "hot@x"], salt_buckets=3)
    assert sorted(tuple(r) for r in both.collect()) == plain
    sized = enrich(events, years, hot_keys={"hot@x": 5, "c@x": 1}, hot_profile_keys={"d@x": 4})
    assert sorted(tuple(r) for r in sized.collect()) == plain


def test_hot_key_buckets_follow_the_key_share():
    from streamfeeds.operators import hot_key_buckets

    # A third of 3,000 partitions' rows: 1,000 buckets; small keys get the minimum.
    got = hot_key_buckets({"a": 100_000, "b": 10, None: 5}, 300_000, 3000)
    assert got == {"a": 1000, "b": 2}
    assert hot_key_buckets({"a": 10}, 10, 8) == {"a": 8}
    assert hot_key_buckets({"a": 1}, 0, 8) == {}


def test_salting_hot_profile_keys_equals_plain_join(spark):
    # One email written many times (made-up profile writes).
    events = spark.createDataFrame([("p@x", "1"), ("p@x", "2"), ("q@x", "3")], "customer string, score string")
    years = spark.createDataFrame(
        [("p@x", str(1900 + i % 50)) for i in range(200)] + [("q@x", "1999"), (None, "1")],
        "email string, birthYear string",
    )
    plain = sorted(tuple(r) for r in enrich(events, years).collect())
    salted = sorted(tuple(r) for r in enrich(events, years, hot_profile_keys=["p@x"], salt_buckets=5).collect())
    assert salted == plain and len(plain) == 401


def test_to_messages(spark):
    # A made-up enriched row.
    df = spark.createDataFrame([("a@x", None, "a@x", "1961")], "customer string, score string, email string, birthYear string")
    keyed = to_messages(df, key="customer").first()
    assert keyed.key == "a@x"
    assert list(json.loads(keyed.value).items()) == [("customer", "a@x"), ("email", "a@x"), ("birthYear", "1961")]
    assert to_messages(df).columns == ["value"]


def test_text_file_counts_with_a_cached_scan(spark, tmp_path):
    from streamfeeds.sources import read_lines

    # Five lines, one blank, no final line feed: four hold 'a', none holds 'b'.
    path = tmp_path / "sample.txt"
    path.write_text("Hello all, this is a sample file\nfor a test.\n\nthanks,\nhave a good day!")
    lines = read_lines(spark, str(path)).cache()
    assert lines.count() == 5
    assert [tuple(r) for r in count_matches(lines, {"a": "a", "b": "b"}).collect()] == [(4, 0)]
    assert matching_lines(lines, "a").count() == 4
    lines.unpersist()


def test_hot_customers_from_message_keys(spark):
    from streamfeeds.plans.topics import hot_customers
    from streamfeeds.schemas import TOPIC_MESSAGE

    # Made-up messages: half carry one key, the rest are spread or keyless.
    keys = ["hot@x"] * 50 + [f"c{i}@x" for i in range(40)] + [None] * 10
    rows = [(None if k is None else bytearray(k.encode()), None, "t", 0, i, None, 0) for i, k in enumerate(keys)]
    messages = spark.createDataFrame(rows, TOPIC_MESSAGE)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert hot_customers(messages, min_share=0.1) == {"hot@x": max(2, -(-50 * partitions // 100))}
    assert hot_customers(messages, min_share=0.1, partitions=64) == {"hot@x": 32}
    # By default a key is hot from two partitions' fair share on.
    assert hot_customers(messages, partitions=3) == {}
    assert hot_customers(messages, partitions=40) == {"hot@x": 20}


def test_hot_events_that_look_alike_fill_all_buckets(spark):
    from streamfeeds.operators.join import _bucket

    # Made-up events: one customer, three different scores, many messages.
    rows = [("hot@x", str(i % 3), i % 4, i) for i in range(4000)]
    events = spark.createDataFrame(rows, "customer string, score string, partition int, offset bigint")
    buckets = events.select(_bucket(events, "customer", {"hot@x": 40}, {}, ("partition", "offset")).alias("b"))
    sizes = [r["count"] for r in buckets.groupBy("b").count().collect()]
    assert len(sizes) == 40 and max(sizes) < 200
    years = spark.createDataFrame([("hot@x", "1961"), ("hot@x", "1962")], "email string, birthYear string")
    plain = enrich(events.drop("partition", "offset"), years)
    salted = enrich(events, years, hot_keys={"hot@x": 40}, spread_by=("partition", "offset"))
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
