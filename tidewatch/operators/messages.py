"""Mailbox operators over exported messages and attachments, and the outbox.

Messages carry ``message_id``, ``received_at``, ``subject``, ``is_read`` and
``has_attachments``; attachments carry ``message_id``, ``attachment_id``,
``name`` and ``content`` (bytes). Nothing here talks to a mail server: reading a
mailbox, marking messages and sending the report become table operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.report import base64_unbroken
from tidewatch.functions.text import contains_ignore_case, timestamp_literal

DEFAULT_NEEDLE = "purchase"
DEFAULT_LIMIT = 100


def message_filter(messages: DataFrame, needle: str = DEFAULT_NEEDLE) -> DataFrame:
    """Unread messages with attachments whose subject contains ``needle``,
    ignoring case. A NULL read flag counts as read, a NULL attachment flag as
    none, a NULL subject as empty. ``'none'`` is a literal needle."""
    unread = ~F.coalesce(F.col("is_read"), F.lit(True))
    with_files = F.coalesce(F.col("has_attachments"), F.lit(False))
    return messages.where(unread & with_files & contains_ignore_case(F.col("subject"), needle))


def message_limit(messages: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` newest messages (NULL times last, then smallest id).

    A top-k: each task keeps its own best ``limit`` rows before one small merge.
    """
    return messages.orderBy(
        F.col("received_at").desc_nulls_last(), F.col("message_id").asc_nulls_last()
    ).limit(limit)


def limited_filter(messages: DataFrame, needle: str = DEFAULT_NEEDLE, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Apply the subject filter only to the ``limit`` newest messages."""
    return message_filter(message_limit(messages, limit), needle)


def pdf_attachments(attachments: DataFrame, kept: DataFrame) -> DataFrame:
    """Attachments named ``*.pdf`` in any case of the messages in ``kept``, with
    their byte size. A message kept twice adds nothing (semi join)."""
    ids = kept.select("message_id")
    pdf = F.coalesce(F.lower(F.col("name")).endswith(".pdf"), F.lit(False))
    return (
        attachments.join(ids, "message_id", "left_semi")
        .where(pdf)
        .select(
            "message_id",
            "attachment_id",
            "name",
            "content",
            F.octet_length("content").cast("bigint").alias("size"),
        )
    )


def mark_read(messages: DataFrame, kept: DataFrame) -> DataFrame:
    """Set ``is_read`` on every message row whose id is among ``kept``; other
    rows keep their flag, NULL included."""
    ids = kept.select("message_id").distinct().withColumn("__hit", F.lit(True))
    marked = messages.join(ids, "message_id", "left")
    return marked.withColumn(
        "is_read", F.when(F.col("__hit"), F.lit(True)).otherwise(F.col("is_read"))
    ).drop("__hit")


def attachment_encode(attachments: DataFrame) -> DataFrame:
    """Name and unbroken base64 text of each attachment (NULL content stays NULL)."""
    return attachments.select(
        "attachment_id", "name", base64_unbroken(F.col("content")).alias("content_b64")
    )


def outbox(recipients: DataFrame, subject: str, body: str, attachment: str) -> DataFrame:
    """One outgoing message per distinct non-NULL recipient, all with the same
    subject, body and attachment location. Nothing is sent."""
    return (
        recipients.where(F.col("to_address").isNotNull())
        .select("to_address")
        .distinct()
        .select(
            "to_address",
            F.lit(subject).alias("subject"),
            F.lit(body).alias("body"),
            F.lit(attachment).alias("attachment"),
        )
    )


def stamp_sent(control: DataFrame, as_of) -> DataFrame:
    """Set ``last_sent`` on every mailing-control row; none added or removed."""
    return control.withColumn("last_sent", timestamp_literal(as_of))
