"""Plain-text log files, read as a table and as a file stream."""

from __future__ import annotations

from footfall.plans.logs import visitor_messages
from footfall.sources import tables
from footfall.streaming import ingest as SI
from footfall.streaming import runner

# Made-up log lines for the test, including lines that must be dropped.
LINES = [
    '10.1.2.3 - bob [02/09/2019:23:46:23 +0200] "GET /a HTTP/1.1" 200 5 "r" "ua"',
    "",
    "not a log line",
    'host.example.org - - [02/Sep/2019:23:46:23 +0200] "GET /b" 404 - "-" "agent x"',
    '10.1.2.3 - bob [02/09/2019:23:46:23 +0200] "GET /a HTTP/1.1" 200 5 "r" "ua"',
]


def _write(folder, name, lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_text_files_to_messages(spark, tmp_path):
    _write(tmp_path / "logs", "access-1.log", LINES)
    lines = tables.read_log_text(spark, str(tmp_path / "logs"))
    assert lines.columns == ["line"] and lines.count() == len(LINES)
    values = sorted(r.value for r in visitor_messages(lines).collect())
    assert values == ["10.1.2.3bobua", "10.1.2.3bobua", "null-agent x"]


def test_text_stream_resumes(spark, tmp_path):
    _write(tmp_path / "logs", "access-1.log", LINES[:2])
    run = tmp_path / "run"
    stream = tables.stream_log_text(spark, str(tmp_path / "logs"))
    runner.run(SI.ingest(stream, str(run / "cp"), out_dir=str(run / "out")))
    _write(tmp_path / "logs", "access-2.log", LINES[2:])
    stream = tables.stream_log_text(spark, str(tmp_path / "logs"))
    runner.run(SI.ingest(stream, str(run / "cp"), out_dir=str(run / "out")))
    values = sorted(r.value for r in spark.read.parquet(str(run / "out")).collect())
    assert values == ["10.1.2.3bobua", "10.1.2.3bobua", "null-agent x"]
