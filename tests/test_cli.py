"""The command line drives a poll, the report and a replay in one session."""

import os
import tempfile

from tests.compare import tables_dir
from tidewatch.__main__ import cmd_monitor, cmd_replay, cmd_send_report, parser


def test_monitor_report_and_replay(spark, capsys):
    work = tempfile.mkdtemp(prefix="cli-")
    state = os.path.join(work, "state")
    tables = tables_dir("sf0.001")
    args = parser().parse_args(["monitor", "--tables", tables, "--state", state])
    cmd_monitor(spark, args)
    cmd_monitor(spark, args)
    out = capsys.readouterr().out
    assert "bootstrap" in out and "cycle 1" in out

    report = parser().parse_args(["send-report", "--tables", tables, "--state", state, "--out", os.path.join(work, "out")])
    cmd_send_report(spark, report)
    written = sorted(os.listdir(os.path.join(work, "out")))
    assert [w.split("-")[0] for w in written] == ["outbox", "report"]

    replayed = parser().parse_args(["replay", "--tables", tables, "--out", os.path.join(work, "log")])
    cmd_replay(spark, replayed)
    assert spark.read.parquet(os.path.join(work, "log")).count() > 0
