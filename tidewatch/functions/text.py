"""Scalar column expressions used by the monitor and its report.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

# A character that is neither Unicode white space nor a separator U+001C..U+001F.
# ``(?U)`` makes ``\s`` Unicode-aware, so tabs and no-break spaces count as blank.
_VISIBLE_CHAR = r"(?U)[^\s\x{1c}-\x{1f}]"


def non_blank(text: Column) -> Column:
    """True when ``text`` has a character other than white space; False for NULL."""
    return F.coalesce(text.rlike(_VISIBLE_CHAR), F.lit(False))


def render_timestamp(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``, with ``.ffffff`` only when
    the microseconds are not zero; NULL stays NULL. The session's time zone does not
    move a time without zone."""
    text = ts.cast("string")  # leaves out the last zeros of a fraction
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(text.contains("."), F.concat_ws(".", F.substring_index(text, ".", 1), fraction)).otherwise(text)


def render_value(value: Column, data_type: DataType) -> Column:
    """Render a typed value as the text the change log stores (NULL kept)."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return render_timestamp(value)
    return value.cast("string")


def quantity_label(n: Column, type_name: Column) -> Column:
    """``'<n> X <type>'``; NULL when the type name is NULL."""
    return F.concat(n.cast("string"), F.lit(" X "), type_name)


def starts_with_ignore_case(text: Column, prefix: str) -> Column:
    """True when ``text`` begins with ``prefix`` in any letter case; NULL for NULL.

    Written as an OR of ``startswith`` over the case variants of the prefix, so
    the predicate is pushed into the Parquet scan (``ilike`` is not).
    """
    variants = {""}
    for ch in prefix:
        variants = {v + c for v in variants for c in {ch.lower(), ch.upper()}}
    cond = None
    for v in sorted(variants):
        term = text.startswith(v)
        cond = term if cond is None else cond | term
    return cond


def contains_ignore_case(text: Column, needle: str) -> Column:
    """True when ``text`` (NULL read as empty) contains ``needle``, ignoring case."""
    return F.lower(F.coalesce(text, F.lit(""))).contains(needle.lower())


def sorted_text_list(values: Column, sep: str = " / ") -> Column:
    """Aggregate: distinct non-NULL values, sorted by code point, joined by ``sep``;
    NULL when there are none (never the empty text)."""
    return F.when(
        F.count(values) > 0, F.array_join(F.array_sort(F.collect_set(values)), sep)
    )


def timestamp_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime``, exact to the
    microsecond and independent of the session and Python time zones."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
