"""Caller-supplied SQL over the validated tables, and attachment files."""

import os
import tempfile

from tests.compare import tables_dir
from tidewatch.operators import messages
from tidewatch.sources.files import read_attachment_files
from tidewatch.sources.tables import Tables


def test_sql_over_validated_tables(spark):
    tables = Tables(spark, tables_dir("sf0.001"))
    got = tables.sql("SELECT count(*) AS n FROM movements WHERE etd IS NOT NULL", ["movements"]).first().n
    assert got == tables.movements.where("etd IS NOT NULL").count()


def test_attachment_files_are_read_per_message(spark):
    root = tempfile.mkdtemp(prefix="mailbox-")
    # Made-up attachment files for the test.
    files = {("7", "a.PDF"): b"%PDF-1.4 one", ("7", "b.pdf.zip"): b"zip", ("8", "c.txt"): b"text"}
    for (message, name), content in files.items():
        os.makedirs(os.path.join(root, message), exist_ok=True)
        with open(os.path.join(root, message, name), "wb") as fh:
            fh.write(content)
    atts = read_attachment_files(spark, root)
    rows = {(r.message_id, r.name): bytes(r.content) for r in atts.collect()}
    assert rows == {(int(m), n): c for (m, n), c in files.items()}
    kept = spark.createDataFrame([(7,)], "message_id bigint")
    pdf = messages.pdf_attachments(atts, kept).collect()
    assert [(r.name, r.size) for r in pdf] == [("a.PDF", len(b"%PDF-1.4 one"))]
