"""Report shaping and mailbox operators on rows built in the test."""

import datetime as dt

from pyspark.sql import functions as F

from tidewatch.functions.text import render_timestamp
from tidewatch.operators import messages, report
from tidewatch.schemas import ATTACHMENTS, CHANGE_LOG, MESSAGES, REPORT


def log_rows(spark, spec):
    """``spec``: (shipment_ref, cycle_id, field) triples."""
    cols = CHANGE_LOG.fieldNames()
    rows = []
    for ref, cycle, field in spec:
        row = {c: None for c in cols}
        row.update({"shipment_ref": ref, "cycle_id": cycle, "field": field, "old_value": "o", "new_value": "n"})
        rows.append(tuple(row[c] for c in cols))
    return spark.createDataFrame(rows, CHANGE_LOG)


def test_bands_outline_and_counts(spark):
    spec = [("S1", 1, "vessel")]
    spec += [("S2", 1, "voyage"), ("S2", 1, "vessel")]
    spec += [("S3", 2, "voyage"), ("S3", 1, "etd"), ("S3", 1, "vessel")]
    spec += [("S4", 1, "vessel"), ("S4", 2, "vessel"), ("S4", 3, "vessel"), ("S4", 3, "unknown")]
    rep = report.change_report(log_rows(spark, spec))
    rows = rep.collect()
    assert len(rows) == 10
    assert sum(r.is_detail for r in rows) == 6
    band = {r.shipment_ref: (r.change_count, r.severity, r.fill_color) for r in rows}
    assert band == {
        "S1": (1, "low", "E8F1FA"),
        "S2": (2, "low", "E8F1FA"),
        "S3": (3, "medium", "FFF9E5"),
        "S4": (4, "high", "FDE2E2"),
    }
    s3 = sorted((r.row_in_group, r.cycle_id, r.field) for r in rows if r.shipment_ref == "S3")
    assert s3 == [(1, 1, "vessel"), (2, 1, "etd"), (3, 2, "voyage")]
    unknown = [r for r in rows if r.field == "unknown"][0]
    pairs = [c for c in REPORT.fieldNames() if c.endswith(("_old", "_new"))]
    assert len(pairs) == 10 and all(unknown[c] is None for c in pairs)
    assert unknown.row_in_group == 4
    s2_vessel = [r for r in rows if r.shipment_ref == "S2" and r.field == "vessel"][0]
    assert (s2_vessel.vessel_old, s2_vessel.vessel_new, s2_vessel.voyage_old) == ("o", "n", None)


def test_report_sort_numbers_all_rows(spark):
    spec = [(f"R{i % 7}", i, "vessel") for i in range(40)] + [("a-lower", 1, "voyage")]
    rep = report.change_report(log_rows(spark, spec))
    sorted_rows = report.report_sort(rep).collect()
    positions = sorted(r.position for r in sorted_rows)
    assert positions == list(range(1, 42))
    ordered = [r.shipment_ref for r in sorted(sorted_rows, key=lambda r: r.position)]
    assert ordered == sorted(ordered)
    assert ordered[-1] == "a-lower"


def test_empty_log_gives_the_full_schema(spark):
    rep = report.change_report(spark.createDataFrame([], CHANGE_LOG))
    assert rep.count() == 0
    assert rep.schema.simpleString() == REPORT.simpleString()


def test_column_widths_are_clamped(spark):
    cols = REPORT.fieldNames()
    row = {c: None for c in cols}
    row.update({"shipment_ref": "x" * 5, "carrier": "y" * 20, "client": "z" * 60, "change_count": 0, "field": ""})
    rep = spark.createDataFrame([tuple(row[c] for c in cols)], REPORT)
    widths = {r.column_name: r.width for r in report.column_widths(rep).collect()}
    assert widths["shipment_ref"] == 14  # the header is longer than the value
    assert widths["carrier"] == 22
    assert widths["client"] == 50
    assert widths["field"] == 10
    assert widths["change_count"] == 14


def test_timestamps_render_with_six_digits_only_when_needed(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 2, 10, 0, 0),), (dt.datetime(2026, 1, 2, 10, 0, 0, 120000),), (None,)],
        "ts timestamp_ntz",
    )
    got = [r[0] for r in df.select(render_timestamp(F.col("ts"))).collect()]
    assert got == ["2026-01-02 10:00:00", "2026-01-02 10:00:00.120000", None]


def mailbox(spark):
    # Made-up messages for the test.
    t = dt.datetime(2026, 1, 1)
    rows = [
        (1, t, "Re: INVOICE 7", False, True),
        (2, t, "Re: INVOICE 7", True, True),
        (3, t, "Re: INVOICE 7", None, True),
        (4, t, "Re: INVOICE 7", False, None),
        (5, t, None, False, True),
        (6, t, "nothing here", False, True),
        (7, t - dt.timedelta(days=1), "invoice again", False, True),
    ]
    return spark.createDataFrame(rows, MESSAGES)


def test_message_filter(spark):
    kept = messages.message_filter(mailbox(spark), "invoice")
    assert sorted(r.message_id for r in kept.collect()) == [1, 7]
    assert messages.message_filter(mailbox(spark), "none").count() == 0


def test_limit_comes_before_the_filter(spark):
    kept = messages.limited_filter(mailbox(spark), "invoice", limit=6)
    assert sorted(r.message_id for r in kept.collect()) == [1]


def test_pdf_attachments_and_encoding(spark):
    msgs = mailbox(spark)
    atts = spark.createDataFrame(
        [(1, 10, "a.PDF", b"x" * 100), (1, 11, "b.pdf.zip", b"y"), (1, 12, None, b"z"), (6, 13, "c.pdf", b"w")],
        ATTACHMENTS,
    )
    pdf = messages.pdf_attachments(atts, messages.message_filter(msgs, "invoice")).collect()
    assert [(r.attachment_id, r.size) for r in pdf] == [(10, 100)]
    enc = {r.attachment_id: r.content_b64 for r in messages.attachment_encode(atts).collect()}
    assert len(enc[10]) == 136 and "\n" not in enc[10]


def test_mark_read_only_touches_kept_messages(spark):
    msgs = mailbox(spark)
    marked = messages.mark_read(msgs, messages.message_filter(msgs, "invoice"))
    flags = {r.message_id: r.is_read for r in marked.collect()}
    assert flags == {1: True, 2: True, 3: None, 4: False, 5: False, 6: False, 7: True}


def test_owner_outbox_sends_each_owner_only_their_rows(spark):
    import tempfile

    from tidewatch.plans import reporting

    cols = CHANGE_LOG.fieldNames()
    rows = []
    # Made-up owner addresses for the test, including odd ones.
    owners = ["a@example.com", "A@example.com", "b@example.com ", None]
    for i in range(12):
        row = {c: None for c in cols}
        row.update(
            {"shipment_ref": f"S{i % 5}", "cycle_id": i, "field": "vessel", "owner_email": owners[i % 4]}
        )
        rows.append(tuple(row[c] for c in cols))
    rep = report.change_report(spark.createDataFrame(rows, CHANGE_LOG))
    box = reporting.owner_outbox(rep, tempfile.mkdtemp(prefix="owner-"), dt.datetime(2026, 1, 2, 3, 4, 5))
    got = {r.to_address: (r.attachment, r.report_rows) for r in box.collect()}
    assert set(got) == {"a@example.com", "A@example.com", "b@example.com "}
    for owner, (folder, n) in got.items():
        back = spark.read.option("header", True).csv(folder)
        assert back.count() == n == 3
        assert {r.owner_email for r in back.collect()} == {owner}


def test_time_literals_ignore_time_zones(spark):
    from tidewatch.functions.text import timestamp_literal

    moment = dt.datetime(2026, 3, 1, 23, 30, 0, 120000)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = spark.range(1).select(timestamp_literal(moment).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == moment


def test_export_round_trip_keeps_awkward_text(spark):
    import tempfile

    from tidewatch.plans import reporting

    cols = REPORT.fieldNames()
    awkward = ['say "hi", then leave', "two\nlines", "", None, "  edges  ", "tab\tinside"]
    rows = []
    for i, text in enumerate(awkward):
        row = {c: None for c in cols}
        row.update(
            {"shipment_ref": f"S{i}", "carrier": text, "client": text, "change_count": i + 1, "cycle_id": i,
             "field": "vessel", "row_in_group": 1, "is_detail": False, "severity": "low"}
        )
        rows.append(tuple(row[c] for c in cols))
    rep = spark.createDataFrame(rows, REPORT)
    back = reporting.export_report(rep, tempfile.mkdtemp(prefix="export-") + "/out")
    assert sorted(back.collect()) == sorted(rep.collect())
