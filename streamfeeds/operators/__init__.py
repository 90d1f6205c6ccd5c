"""DataFrame-to-DataFrame transforms.

The transforms run no action and work on batch and streaming input alike.
``frequent_keys`` is the one helper that runs a job: a bounded aggregate over
a batch DataFrame that names the keys worth salting.
"""

from streamfeeds.operators.changes import (
    customer_birth_years,
    customer_records,
    decode_change_feed,
    first_members,
    parse_envelopes,
)
from streamfeeds.operators.join import enrich, frequent_keys, hot_key_buckets
from streamfeeds.operators.lines import count_matches, matching_lines, split_lines
from streamfeeds.operators.logs import RISK_MARKER, extract_log_risk, risk_json_text
from streamfeeds.operators.messages import to_messages
from streamfeeds.operators.risk import decode_risk_events, message_text

__all__ = [
    "RISK_MARKER",
    "count_matches",
    "customer_birth_years",
    "customer_records",
    "decode_change_feed",
    "decode_risk_events",
    "enrich",
    "extract_log_risk",
    "first_members",
    "frequent_keys",
    "hot_key_buckets",
    "matching_lines",
    "message_text",
    "parse_envelopes",
    "risk_json_text",
    "split_lines",
    "to_messages",
]
