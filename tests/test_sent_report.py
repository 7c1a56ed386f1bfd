"""The report jobs export, fill the outbox and stamp, in this order."""

import glob
import os

import pytest

from tests.compare import spark_rows, tables_dir
from tidewatch import jobs
from tidewatch.operators import report


@pytest.mark.parametrize("job, log", [("change_report", "history_replay"), ("change_report_with_reason", "history_replay_with_reason")])
def test_report_is_sorted_sent_and_then_stamped(spark, tmp_path, monkeypatch, job, log):
    monkeypatch.setattr(jobs, "fresh_folder", lambda spark, name: f"{tmp_path}/{name}")
    folder = tables_dir("odd")
    found = getattr(jobs, job)(spark, folder)
    assert spark_rows(found) == spark_rows(report.change_report(getattr(jobs, log)(spark, folder))) != []
    exported, box, control = (glob.glob(f"{tmp_path}/report-send/{x}-*")[0] for x in ("report", "outbox", "mailing-control"))
    done = [os.path.getmtime(f"{x}/_SUCCESS") for x in (exported, box, control)]
    assert done == sorted(done)
    lines = [r.value for f in sorted(glob.glob(f"{exported}/part-*")) for r in spark.read.text(f).collect()]
    keys = [(r.shipment_ref, r.row_in_group) for f in sorted(glob.glob(f"{exported}/part-*")) for r in jobs.reporting.read_report(spark, f).collect()]
    assert keys == sorted(keys) and lines[0].startswith("shipment_ref,carrier,client,change_count")
    staff = {r.email for r in spark.read.parquet(f"{folder}/staff_users.parquet").collect()} - {None}
    assert {(r.to_address, r.attachment) for r in spark.read.parquet(box).collect()} == {(s, exported) for s in staff}
    stamped = spark.read.parquet(control)
    assert stamped.where("last_sent IS NULL").isEmpty() and stamped.count() == spark.read.parquet(f"{folder}/staff_users.parquet").count()
