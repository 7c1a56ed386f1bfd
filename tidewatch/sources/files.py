"""Attachment files as a table.

Exported mailboxes keep each message's attachments in a folder named after the
message id (``<root>/<message_id>/<file name>``). Spark's ``binaryFile`` source
reads them as rows with the file's bytes; files are split across tasks, so a
large export is read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_attachment_files(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Attachments under ``root``: ``message_id`` (from the parent folder name),
    ``attachment_id`` (a stable hash of the path), ``name`` (the file name),
    ``content`` (bytes). ``pattern`` narrows the file names, e.g. ``*.pdf``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern is not None:
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.load(root)
    parts = F.split(F.col("path"), "/")
    message = F.element_at(parts, -2)
    return files.select(
        F.when(message.rlike(r"^[0-9]+$"), message.cast("bigint")).alias("message_id"),
        F.xxhash64("path").alias("attachment_id"),
        F.element_at(parts, -1).alias("name"),
        F.col("content"),
    )
