"""Sending the change report: export, outbox, then the sent stamp.

The report is exported as CSV with a header row, one outgoing message per
recipient is written to an outbox table pointing at the export, and only then
is every mailing-control row stamped with the send time, as a new version.
Nothing is mailed from here; a mail relay reads the outbox.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewatch.functions.report import DEFAULT_BODY, DEFAULT_SUBJECT_TITLE, report_subject
from tidewatch.functions.text import timestamp_literal
from tidewatch.operators import messages
from tidewatch.operators.report import change_report
from tidewatch.schemas import REPORT
from tidewatch.sources.store import ensure_checkpoint_dir
from tidewatch.spec import SHIPMENTS, ChangeSpec


# How the CSV export writes NULL, so that it reads back apart from empty text.
CSV_NULL = "\\N"
MAX_TEXT = 2**31 - 1
TEXTS = [f.name for f in REPORT.fields if f.dataType == StringType()]


def export_report(report: DataFrame, folder: str) -> DataFrame:
    """Write the report as CSV with a header row to ``folder``, sorted by shipment
    and outline position over all files, and read it back under the report
    schema. NULL is written as ``\\N`` and read back as NULL; a text that starts
    with a backslash gets a second one on the way, so it stays apart. Empty text as a quoted empty field; leading and trailing blanks, quotes and
    line breaks are kept."""
    marked = {c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in TEXTS}
    (
        report.orderBy("shipment_ref", "row_in_group").withColumns(marked)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("escape", '"')
        .csv(folder)
    )
    return read_report(report.sparkSession, folder)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """An exported report, as it was before the export."""
    plain = {c: F.when(F.col(c).startswith("\\"), F.substring(c, 2, MAX_TEXT)).otherwise(F.col(c)) for c in TEXTS}
    return (
        spark.read.schema(REPORT)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("nullValue", CSV_NULL)
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(folder)
        .withColumns(plain)
    )


def subject_text(spark, title: str, as_of: dt.datetime) -> str:
    """The mail subject for a report sent at ``as_of``."""
    return spark.range(1).select(report_subject(title, timestamp_literal(as_of))).first()[0]


def send_report(
    log: DataFrame,
    recipients: DataFrame,
    out_dir: str,
    as_of: dt.datetime,
    title: str = DEFAULT_SUBJECT_TITLE,
    body: str = DEFAULT_BODY,
    control: DataFrame | None = None,
    spec: ChangeSpec = SHIPMENTS,
) -> dict[str, str]:
    """Export the report of ``log``, write the outbox for ``recipients`` (a
    ``to_address`` column) and then ``control``, the mailing-control table, with
    every row stamped. Without one nothing is stamped.

    Returns the folders written: ``report``, ``outbox`` and, if stamped, ``control``.
    """
    spark = log.sparkSession
    stamp = as_of.strftime("%Y%m%dT%H%M%S")
    paths = {
        "report": os.path.join(out_dir, f"report-{stamp}"),
        "outbox": os.path.join(out_dir, f"outbox-{stamp}"),
    }
    export_report(change_report(log, spec), paths["report"])
    box = messages.outbox(recipients, subject_text(spark, title, as_of), body, paths["report"])
    box.write.mode("errorifexists").parquet(paths["outbox"])
    if control is None:
        return paths
    paths["control"] = os.path.join(out_dir, f"mailing-control-{stamp}")
    messages.stamp_sent(control, as_of).write.mode("errorifexists").parquet(paths["control"])
    return paths


def owner_outbox(
    report: DataFrame,
    out_dir: str,
    as_of: dt.datetime,
    title: str = DEFAULT_SUBJECT_TITLE,
    body: str = DEFAULT_BODY,
) -> DataFrame:
    """Send each responsible owner only their own shipments' report rows.

    The export is written once, partitioned by a path-safe hash of the owner
    address, so each owner's rows sit in their own folder; the outbox gets one
    message per distinct non-NULL owner address, pointing at that folder, with
    the number of report rows it holds. Rows without an owner stay in the
    export but are sent to nobody. The report is computed once, so the export
    and the counts hold the same rows.
    """
    spark = report.sparkSession
    ensure_checkpoint_dir(spark)
    report = report.checkpoint()
    folder = os.path.join(out_dir, f"report-by-owner-{as_of.strftime('%Y%m%dT%H%M%S')}")
    owner_key = F.sha2(F.col("owner_email"), 256)
    (
        report.withColumn("owner_key", owner_key)
        .hint("rebalance", "owner_key")
        .write.mode("errorifexists")
        .partitionBy("owner_key")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("escape", '"')
        .csv(folder)
    )
    subject = subject_text(spark, title, as_of)
    per_owner = (
        report.where(F.col("owner_email").isNotNull())
        .groupBy("owner_email")
        .agg(F.count(F.lit(1)).cast("bigint").alias("report_rows"))
    )
    return per_owner.select(
        F.col("owner_email").alias("to_address"),
        F.lit(subject).alias("subject"),
        F.lit(body).alias("body"),
        F.concat(F.lit(folder + "/owner_key="), owner_key).alias("attachment"),
        "report_rows",
    )
