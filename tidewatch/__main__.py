"""Command line: ``python -m tidewatch <command> ...`` (or via spark-submit).

Commands:

* ``monitor``: one poll of the open-shipment view against the store;
* ``send-report``: export the visible log's report, write the outbox and stamp;
* ``replay``: write the change log that polling every stored cycle would leave;
* ``stream``: run the monitor as a stream over a folder of snapshot files.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import rules
from tidewatch.plans import monitor, replay, reporting, shipments
from tidewatch.schemas import MAILING_CONTROL
from tidewatch.sources.store import ChangeStore
from tidewatch.sources.tables import Tables
from tidewatch.spec import SHIPMENTS, SHIPMENTS_WITH_REASON
from tidewatch.streaming.monitor_stream import start_monitor_stream


def _spec(args):
    return SHIPMENTS_WITH_REASON if args.with_reason else SHIPMENTS


def cmd_monitor(spark, args) -> int:
    tables = Tables(spark, args.tables)
    store = ChangeStore(spark, args.state)
    view = shipments.open_shipments(tables)
    result = monitor.run_cycle(
        store, view, rules.departure_lookup(tables.movements), _spec(args), allow_empty=args.allow_empty, cycle=args.cycle
    )
    if result.cycle_id is None:
        print("empty view: cycle skipped, snapshot kept")
    elif result.bootstrapped:
        print(f"cycle {result.cycle_id}: bootstrap snapshot stored")
    else:
        summary = store.read("changes").where(F.col("cycle_id") == result.cycle_id).groupBy("field").count()
        print(f"cycle {result.cycle_id}: " + ", ".join(f"{r[0]}={r[1]}" for r in summary.collect()))
    return 0


def cmd_send_report(spark, args) -> int:
    tables = Tables(spark, args.tables)
    store = ChangeStore(spark, args.state)
    recipients = tables.staff_users.select(F.col("email").alias("to_address"))
    control = spark.read.schema(MAILING_CONTROL).parquet(args.control) if args.control else None
    as_of = dt.datetime.now().replace(microsecond=0)
    paths = reporting.send_report(store.visible_log(), recipients, args.out, as_of, title=args.title, control=control)
    for kind, path in paths.items():
        print(f"{kind}: {path}")
    return 0


def cmd_replay(spark, args) -> int:
    tables = Tables(spark, args.tables)
    log = replay.history_replay(tables.shipment_snapshots, tables.movements, _spec(args))
    log.write.mode("errorifexists").partitionBy("cycle_id").parquet(args.out)
    print(f"log written to {args.out}")
    return 0


def cmd_stream(spark, args) -> int:
    store = ChangeStore(spark, args.state)
    query = start_monitor_stream(
        spark,
        args.notices,
        args.snapshots,
        store,
        args.checkpoint,
        lambda: rules.departure_lookup(Tables(spark, args.tables).movements),
        _spec(args),
        available_now=args.once,
        interval=args.interval,
        files_per_batch=args.files_per_batch,
    )
    query.awaitTermination()
    return 0


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tidewatch", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    m = sub.add_parser("monitor", help="one poll against the store")
    m.add_argument("--tables", required=True, help="folder of source tables")
    m.add_argument("--state", required=True, help="store folder (shared storage)")
    m.add_argument("--cycle", type=int, default=None, help="number of this poll; repeating it replaces it")
    m.add_argument("--allow-empty", action="store_true", help="accept an empty view and purge")
    m.add_argument("--with-reason", action="store_true", help="admit date changes with a reason")
    m.set_defaults(run=cmd_monitor)

    r = sub.add_parser("send-report", help="export, outbox and stamp")
    r.add_argument("--tables", required=True)
    r.add_argument("--state", required=True)
    r.add_argument("--out", required=True, help="folder for the export, outbox and control table")
    r.add_argument("--control", default=None, help="mailing-control table to stamp")
    r.add_argument("--title", default="Shipment change report ")
    r.set_defaults(run=cmd_send_report)

    y = sub.add_parser("replay", help="replay the stored snapshot history")
    y.add_argument("--tables", required=True)
    y.add_argument("--out", required=True)
    y.add_argument("--with-reason", action="store_true")
    y.set_defaults(run=cmd_replay)

    s = sub.add_parser("stream", help="run the monitor as a stream")
    s.add_argument("--snapshots", required=True, help="the snapshot table")
    s.add_argument("--notices", required=True, help="folder receiving finished-snapshot notices")
    s.add_argument("--tables", required=True, help="folder with the movements table")
    s.add_argument("--state", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--once", action="store_true", help="process what is there and stop")
    s.add_argument("--interval", default="10 minutes")
    s.add_argument("--files-per-batch", type=int, default=None)
    s.add_argument("--with-reason", action="store_true")
    s.set_defaults(run=cmd_stream)
    return p


def main(argv=None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewatch-{args.command}").getOrCreate()
    try:
        return args.run(spark, args)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
