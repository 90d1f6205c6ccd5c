"""Command-line entry points.

    python -m streamfeeds run risk_birth_year_join /data/feeds /data/out/pairs
    python -m streamfeeds count-lines /logs/app.log "Risk for customer"
    python -m streamfeeds watch-logs /logs
    python -m streamfeeds watch-logs /logs --table /out/risk --checkpoint /chk/risk
    python -m streamfeeds watch-topic risk --brokers host:9092
    python -m streamfeeds publish-risk --brokers host:9092 --checkpoint hdfs:///chk/customer-risk
    python -m streamfeeds republish-changes --brokers host:9092 --checkpoint hdfs:///chk/test-output

On a cluster: ``spark-submit --py-files streamfeeds.zip streamfeeds/__main__.py
...``; the master then comes from spark-submit. ``--master`` sets it for a
plain ``python`` run.
"""

from __future__ import annotations

import argparse
import json

from streamfeeds.operators import count_matches, customer_birth_years, decode_risk_events
from streamfeeds.plans import customers, lines, streams, summaries, topics
from streamfeeds.session import build_session
from streamfeeds.sources import read_kafka, read_lines
from streamfeeds.streaming import write_console

JOBS = {
    "line_substring_counts": lines.line_substring_counts,
    "risk_line_count": lines.risk_line_count,
    "risk_lines": lines.risk_lines,
    "document_line_counts": lines.document_line_counts,
    "log_risk_json_text": lines.log_risk_json_text,
    "log_risk_extract": streams.log_risk_extract,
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
    "console_micro_batches": streams.console_micro_batches,
    "feed_quarantine": summaries.feed_quarantine,
    "daily_risk_summary": summaries.daily_risk_summary,
    "customer_step_activity": summaries.customer_step_activity,
    "customer_current_risk": customers.customer_current_risk,
    "customer_profile_history": customers.customer_profile_history,
    "customer_risk_episodes": customers.customer_risk_episodes,
    "risk_birth_year_as_of": customers.risk_birth_year_as_of,
    "risk_events_unmatched": customers.risk_events_unmatched,
    "risk_range_summary": summaries.risk_range_summary,
    "risk_by_birth_year": summaries.risk_by_birth_year,
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="streamfeeds", description="Spark jobs over logs and message feeds.")
    p.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one job over stored feeds and write its result as Parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the stored feeds as Parquet")
    run.add_argument("out", help="where to write the result")

    count = sub.add_parser("count-lines", help="count lines of text files holding each needle")
    count.add_argument("path", help="text file or folder")
    count.add_argument("needles", nargs="+")

    logs = sub.add_parser("watch-logs", help="watch a log folder")
    logs.add_argument("folder")
    logs.add_argument("--table", help="append typed risk records here instead of printing lines")
    logs.add_argument("--checkpoint", help="checkpoint folder for --table")
    logs.add_argument("--once", action="store_true", help="with --table: read what has landed, then stop")

    topic = sub.add_parser("watch-topic", help="print decoded messages of a live topic")
    topic.add_argument("feed", choices=["risk", "changes"])
    topic.add_argument("--brokers", required=True)
    topic.add_argument("--topic", help="topic name (default: the feed's topic)")
    topic.add_argument("--max-offsets-per-trigger", type=int, default=100_000, help="messages in a batch, at most")

    for name, help_text in (
        ("publish-risk", "join both live topics and publish keyed JSON"),
        ("republish-changes", "republish decoded change-feed members"),
    ):
        live = sub.add_parser(name, help=help_text)
        live.add_argument("--brokers", required=True)
        live.add_argument("--checkpoint", required=True)
        live.add_argument("--max-offsets-per-trigger", type=int, default=streams.MAX_OFFSETS_PER_TRIGGER)
        live.add_argument("--min-partitions", type=int, default=None)
        live.add_argument("--once", action="store_true", help="process what is available now, then stop")
        if name == "publish-risk":
            live.add_argument("--out-brokers", default=None)
            live.add_argument("--hot-key", action="append", default=[], help="customer to spread in the join from now on")
            live.add_argument("--recount", action="store_true", help="look for hot customers again, not only at the first start")
            live.add_argument("--state-partitions", type=int, default=None, help="join state partitions (first start)")
    return p


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"streamfeeds-{args.command}", master=args.master)
    if args.command == "run":
        JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    elif args.command == "count-lines":
        needles = {needle: needle for needle in args.needles}
        counts = count_matches(read_lines(spark, args.path), needles).first().asDict()
        print(json.dumps(counts))
    elif args.command == "watch-logs":
        if args.table:
            if not args.checkpoint:
                raise SystemExit("--checkpoint is required with --table")
            streams.log_risk_to_table(spark, args.folder, args.table, args.checkpoint, once=args.once).awaitTermination()
        else:
            streams.log_folder_to_console(spark, args.folder).awaitTermination()
    elif args.command == "watch-topic":
        bound = {"maxOffsetsPerTrigger": str(args.max_offsets_per_trigger)}
        if args.feed == "risk":
            messages = read_kafka(spark, args.brokers, args.topic or streams.RISK_TOPIC, **bound)
            decoded = decode_risk_events(messages, ("customer", "score"))
        else:
            messages = read_kafka(spark, args.brokers, args.topic or streams.CHANGE_TOPIC, **bound)
            decoded = customer_birth_years(messages)
        write_console(decoded).awaitTermination()
    elif args.command == "publish-risk":
        streams.customer_risk_to_kafka(
            spark,
            args.brokers,
            args.checkpoint,
            hot_keys=args.hot_key,
            out_servers=args.out_brokers,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
            min_partitions=args.min_partitions,
            once=args.once,
            partitions=args.state_partitions,
            recount=args.recount,
        ).awaitTermination()
    elif args.command == "republish-changes":
        streams.change_payload_to_kafka(
            spark,
            args.brokers,
            args.checkpoint,
            max_offsets_per_trigger=args.max_offsets_per_trigger,
            min_partitions=args.min_partitions,
            once=args.once,
        ).awaitTermination()


if __name__ == "__main__":
    main()
