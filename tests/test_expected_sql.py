"""Each job against its DuckDB statement, on the small and the odd tables."""

import pytest

from streamfeeds.plans import expected_sql, lines, streams, topics
from tests import compare

JOBS = {
    "line_substring_counts": lines.line_substring_counts,
    "risk_line_count": lines.risk_line_count,
    "risk_lines": lines.risk_lines,
    "document_line_counts": lines.document_line_counts,
    "log_risk_json_text": lines.log_risk_json_text,
    "log_risk_extract": streams.log_risk_extract,
    "log_risk_extract_batch": lines.log_risk_extract,
    "risk_message_text": topics.risk_message_text,
    "change_envelopes": topics.change_envelopes,
    "change_first_elements": topics.change_first_elements,
    "risk_birth_year_join": topics.risk_birth_year_join,
    "log_risk_birth_years": topics.log_risk_birth_years,
    "risk_topic_events": streams.risk_topic_events,
    "risk_topic_events_dated": streams.risk_topic_events_dated,
    "risk_events_by_sql": streams.risk_events_by_sql,
    "change_feed_decode": streams.change_feed_decode,
    "customer_records": streams.customer_records,
    "customer_birth_years": streams.customer_birth_years,
    "change_payload_publish": streams.change_payload_publish,
    "log_stream_raw": streams.log_stream_raw,
    "customer_risk_publish": streams.customer_risk_publish,
}
JSON_VALUE_COLUMNS = {"customer_risk_publish": {1}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    cols, rows = compare.rows_of(JOBS[name](spark, data_dir))
    sql = getattr(expected_sql, name.removesuffix("_batch").upper())
    want_cols, want_rows = compare.duck(data_dir, sql)
    assert cols == want_cols
    assert len(rows) == len(want_rows)
    assert compare.diff(rows, want_rows, JSON_VALUE_COLUMNS.get(name, set())) == ""
