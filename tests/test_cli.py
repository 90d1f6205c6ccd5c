import json

import pytest

from streamfeeds.__main__ import JOBS, main, parser


def test_every_job_is_offered():
    args = parser().parse_args(["run", "risk_birth_year_join", "/in", "/out"])
    assert args.job in JOBS


def test_live_jobs_require_brokers_and_checkpoint():
    with pytest.raises(SystemExit):
        parser().parse_args(["publish-risk", "--checkpoint", "/chk"])
    with pytest.raises(SystemExit):
        parser().parse_args(["publish-risk", "--brokers", "b:9092"])


def test_count_lines_prints_counts(spark, tmp_path, capsys):
    path = tmp_path / "app.log"
    path.write_text("INFO: Risk for customer: a\nDEBUG: Risk for customer: b\n\ninfo: risk for customer: c")
    main(["count-lines", str(path), "Risk for customer", "b"])
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"Risk for customer": 2, "b": 1}


def test_watch_logs_once_appends_records_and_stops(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    # A made-up log file.
    (logs / "a.log").write_text('INFO: Risk for customer: a@x {"customer":"a@x","score":2.50}\nWARN: slow\n')
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "chk")
    main(["watch-logs", str(logs), "--table", table, "--checkpoint", checkpoint, "--once"])
    (logs / "b.log").write_text('INFO: Risk for customer: b@x {"customer":"b@x","score":1}\n')
    main(["watch-logs", str(logs), "--table", table, "--checkpoint", checkpoint, "--once"])
    rows = sorted(tuple(r)[:2] for r in spark.read.parquet(table).collect())
    assert rows == [("a@x", "2.5"), ("b@x", "1")]
