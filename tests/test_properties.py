"""Expressions and operators against plain-Python versions on generated rows.

Each example builds one DataFrame from a whole list of generated values, so a
handful of Spark jobs covers thousands of rows.
"""

import base64
import json
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from streamfeeds.functions import decode_base64_text, json_fragment, text_before
from streamfeeds.operators import (
    count_matches,
    customer_birth_years,
    decode_change_feed,
    enrich,
    split_lines,
    to_messages,
)

SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list("ab{}-\n\r é\t\"")), max_size=30)
STRICT_BASE64 = re.compile(r"[A-Za-z0-9+/]*={0,2}")


def _column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), max_size=300))
def test_json_fragment_and_text_before(spark, values):
    rows = _column(spark, values).select(json_fragment("v"), text_before("v", "-")).collect()
    for v, (fragment, before) in zip(values, rows):
        assert fragment == (None if v is None or "{" not in v else "{" + v.split("{")[1])
        assert before == (None if v is None else v.split("-")[0])


# Generated base64 text, much of it invalid on purpose.
@SETTINGS
@given(
    st.lists(
        st.one_of(
            st.none(),
            st.text(alphabet=st.sampled_from(list("aGk=YQ+/!% \n")), max_size=12),
            st.text(max_size=20).map(lambda s: base64.b64encode(s.encode()).decode()),
        ),
        max_size=300,
    )
)
def test_decode_base64_text_is_strict_padded_base64(spark, values):
    got = [r[0] for r in _column(spark, values).select(decode_base64_text("v")).collect()]
    for v, g in zip(values, got):
        if v is None or not STRICT_BASE64.fullmatch(v) or len(v) % 4:
            assert g is None
        else:
            try:
                want = base64.b64decode(v, validate=True).decode("utf-8")
            except (ValueError, UnicodeDecodeError):
                continue
            assert g == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), max_size=200))
def test_document_line_counts_match_python(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = count_matches(split_lines(docs), {"a": "a", "b": "b"}).first()
    lines = [line for t in texts if t is not None for line in t.split("\n")]
    assert (got.a, got.b) == (sum("a" in x for x in lines), sum("b" in x for x in lines))


KEYS = st.sampled_from(["a@x", "A@x", "a@x ", "b@x", "é@x", None])


@SETTINGS
@given(
    st.lists(st.tuples(KEYS, st.sampled_from(["1.5", None, "-3"])), max_size=150),
    st.lists(st.tuples(KEYS, st.sampled_from(["1961", "", "04/17/1961"])), max_size=40),
    st.lists(KEYS, max_size=2),
    st.integers(min_value=1, max_value=5),
)
def test_enrich_matches_nested_loop_join(spark, events, profiles, hot, buckets):
    ev = spark.createDataFrame(events, "customer string, score string")
    pr = spark.createDataFrame(profiles, "email string, birthYear string")
    want = Counter((c, s, e, y) for c, s in events for e, y in profiles if c is not None and c == e)
    for kwargs in ({}, {"hot_keys": hot}, {"hot_profile_keys": hot}):
        got = Counter(tuple(r) for r in enrich(ev, pr, salt_buckets=buckets, **kwargs).collect())
        assert got == want


@SETTINGS
@given(
    st.lists(
        st.fixed_dictionaries(
            {"email": st.one_of(st.none(), st.emails()), "birthDay": st.one_of(st.none(), st.dates().map(str), st.just(""))}
        ),
        max_size=60,
    )
)
def test_change_feed_round_trip(spark, members):
    # Made-up customer members, encoded as the store would publish them.
    bodies = []
    for m in members:
        element = base64.b64encode(json.dumps(m).encode()).decode()
        bodies.append(json.dumps({"key": "Q3VzdG9tZXI=", "zSetEntries": [{"element": element, "score": 1.0}]}))
    msgs = spark.createDataFrame([(bytearray(b.encode()),) for b in bodies], "value binary")
    decoded = [json.loads(r.customer) for r in decode_change_feed(msgs).collect()]
    assert decoded == members
    years = Counter(tuple(r) for r in customer_birth_years(msgs).collect())
    want = Counter(
        (m["email"], m["birthDay"].split("-")[0]) for m in members if m["email"] is not None and m["birthDay"] is not None
    )
    assert years == want


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.one_of(st.none(), TEXT)), max_size=100))
def test_messages_round_trip(spark, rows):
    df = spark.createDataFrame(rows, "customer string, score string")
    for (customer, score), msg in zip(rows, to_messages(df, key="customer").collect()):
        assert msg.key == customer
        members = json.loads(msg.value, object_pairs_hook=list)
        assert members == [(k, v) for k, v in (("customer", customer), ("score", score)) if v is not None]


def _score_token(draw_kind, value):
    if draw_kind == "float":
        return f"{value:.2f}"
    if draw_kind == "int":
        return str(int(value))
    if draw_kind == "string":
        return json.dumps(f"{value:.2f}")
    return "null"


def _expected_score(kind, value):
    if kind == "float":
        return repr(float(f"{value:.2f}"))
    if kind == "int":
        return str(int(value))
    if kind == "string":
        return f"{value:.2f}"
    return None


RISK_LINE = st.tuples(
    st.sampled_from(["", "2026-03-02 10:15:22,123 ", "  "]),
    st.sampled_from(["INFO", "DEBUG", "info"]),
    st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("abc.@_é ")), min_size=1, max_size=12)),
    st.sampled_from(["float", "int", "string", "null"]),
    st.floats(min_value=-10, max_value=10, allow_nan=False),
    st.sampled_from(["2026-03-05T17:05:34.350Z", "2026-03-05T23:30:00.000-08:00", "2026-03-05", "bad", ""]),
    st.sampled_from(["", " with timestamp: 1772414", "\t"]),
    st.booleans(),
)


@SETTINGS
@given(st.lists(RISK_LINE, max_size=150))
def test_log_risk_extract_matches_python(spark, specs):
    from streamfeeds.operators import extract_log_risk

    values, want = [], []
    for prefix, level, customer, kind, score, date, suffix, nested in specs:
        body = {"customer": customer} if customer is not None else {}
        fields = [f"{json.dumps(k)}:{json.dumps(v)}" for k, v in body.items()]
        fields.append(f'"score":{_score_token(kind, score)}')
        if nested:
            fields.append('"device":{"id":1}')
        fields.append(f'"riskDate":{json.dumps(date)}')
        line = f"{prefix}{level}: Risk for customer: x {{{','.join(fields)}}}{suffix}"
        values.append(line)
        if level != "INFO":
            continue
        if nested:
            want.append((None, None, None))
            continue
        day = date[:10] if date[:10] == "2026-03-05" else None
        want.append((customer, _expected_score(kind, score), day))
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(c, s, None if d is None else d.isoformat()) for c, s, d in extract_log_risk(lines).collect()]
    assert Counter(got) == Counter(want)


ENVELOPE = st.fixed_dictionaries(
    {},
    optional={
        "key": st.sampled_from(["Q3VzdG9tZXI=", "U3RlcFNlc3Npb24=", None]),
        "existType": st.sampled_from(["NONE", "XX", "NX", None]),
        "ch": st.booleans(),
        "incr": st.booleans(),
        "expiredType": st.sampled_from(["EX", None]),
        "zSetEntries": st.one_of(
            st.none(),
            st.lists(
                st.fixed_dictionaries({"element": st.sampled_from(["aGk=", "a", "YQ=="]), "score": st.floats(0, 1e12)}),
                max_size=3,
            ),
        ),
    },
)


@SETTINGS
@given(st.lists(st.one_of(ENVELOPE.map(json.dumps), st.sampled_from(["not json", "", '{"key":"Q3Vz'])), max_size=120))
def test_change_envelopes_match_python(spark, bodies):
    from streamfeeds.operators import first_members, parse_envelopes

    # Made-up change messages, some corrupted on purpose.
    msgs = spark.createDataFrame([(bytearray(b.encode()),) for b in bodies], "value binary")
    got = [tuple(r) for r in parse_envelopes(msgs).collect()]
    firsts = [tuple(r) for r in first_members(msgs).collect()]
    for body, row, first in zip(bodies, got, firsts):
        try:
            env = json.loads(body)
        except ValueError:
            assert row == (None,) * 8 and first == (None, None)
            continue
        entries = env.get("zSetEntries")
        text = {k: env.get(k) for k in ("key", "value", "expiredType", "expiredValue", "existType")}
        ch = None if env.get("ch") is None else json.dumps(env["ch"])
        want = (*text.values(), ch, env.get("incr"), None if entries is None else len(entries))
        assert row == want
        assert first == (env.get("key"), entries[0]["element"] if entries else None)


RISK_EVENT_SPEC = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a@x", "B@x ", "é@x", ""])),
    st.sampled_from(["customer", "Customer", None]),
    st.sampled_from(["float", "int", "string", "null", None]),
    st.floats(min_value=-10, max_value=10, allow_nan=False),
    st.sampled_from(["2026-03-05T17:05:34.350Z", "2026-03-05T23:30:00.000-08:00", "2026-03-05", "bad", "", None]),
    st.booleans(),
    st.booleans(),
    st.booleans(),
)


@SETTINGS
@given(st.lists(RISK_EVENT_SPEC, max_size=150))
def test_risk_topic_decoding_matches_python(spark, specs):
    from streamfeeds.operators import decode_risk_events

    bodies, want = [], []
    for customer, field, kind, score, date, reverse, spaced, extra in specs:
        members = []
        if field is not None:
            members.append((field, json.dumps(customer)))
        if kind is not None:
            members.append(("score", _score_token(kind, score)))
        if date is not None:
            members.append(("riskDate", json.dumps(date)))
        if extra:
            members.append(("trace", json.dumps("x" * 50)))
        if reverse:
            members.reverse()
        sep = ", " if spaced else ","
        bodies.append("{" + sep.join(f'"{k}":{v}' for k, v in members) + "}")
        day = date[:10] if date and date[:10] == "2026-03-05" else None
        want.append(
            (customer if field == "customer" else None, None if kind is None else _expected_score(kind, score), day)
        )
    # Made-up risk messages.
    msgs = spark.createDataFrame([(bytearray(b.encode()),) for b in bodies], "value binary")
    got = [(c, s, None if d is None else d.isoformat()) for c, s, d in decode_risk_events(msgs).collect()]
    assert got == want
