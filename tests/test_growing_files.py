"""Log files that grow while they are read, with lines made up for these tests."""

import pytest

from streamfeeds.sources import growing, stream_growing_lines
from streamfeeds.streaming import run_to_table


def test_every_line_of_growing_files_comes_once(spark, tmp_path):
    logs, job = tmp_path / "logs", str(tmp_path / "job")
    (logs / "deeper").mkdir(parents=True)
    run = lambda: sorted(r.value for r in run_to_table(spark, stream_growing_lines(spark, str(logs)), "lines", folder=job).collect())
    (logs / "a.log").write_bytes("first\n\nzwölf\r\nhalf a li".encode())
    (logs / "deeper" / "b.log").write_bytes(b"b\n")
    (logs / ".hidden").write_bytes(b"no\n")
    assert run() == ["", "b", "first", "zwölf"]
    assert run() == ["", "b", "first", "zwölf"]
    with open(logs / "a.log", "ab") as file:
        file.write(b"ne\nfirst\n")
    (logs / "c.log").write_bytes(b"c\n")
    assert run() == ["", "b", "c", "first", "first", "half a line", "zwölf"]


@pytest.mark.parametrize("size", [1, 2, 3, 7, 1_000])
def test_stretches_share_no_line(tmp_path, monkeypatch, size):
    monkeypatch.setattr(growing, "TASK_BYTES", size)
    monkeypatch.setattr(growing, "PIECE_BYTES", 3)
    lines = ["", "a", "bc", "", "", "a longer line", "x"]
    (tmp_path / "log").write_text("\n".join(lines) + "\nrest")
    reader = growing.GrowingLinesReader(str(tmp_path))
    end = reader.latestOffset()
    assert end == {"log": len("\n".join(lines)) + 1}
    found = [x for part in reader.partitions({}, end) for batch in reader.read(part) for x in batch.column(0).to_pylist()]
    assert found == lines
