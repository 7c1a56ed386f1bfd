"""Column expressions of the change report and its outgoing message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity bands of a shipment by its number of logged changes, with the
# report's fill colour for each: (band, fill colour, lowest count in band).
SEVERITY_BANDS = (
    ("high", "FDE2E2", 4),
    ("medium", "FFF9E5", 3),
    ("low", "E8F1FA", 1),
)

DEFAULT_SUBJECT_TITLE = "Shipment change report "
DEFAULT_BODY = "The shipment change report is attached."


def _band(count: Column, pick: int) -> Column:
    expr = None
    for band in SEVERITY_BANDS:
        value = F.lit(band[pick])
        cond = count >= band[2]
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def severity(count: Column) -> Column:
    """``high`` for 4 or more changes, ``medium`` for 3, ``low`` for 1 or 2; NULL otherwise."""
    return _band(count, 0)


def fill_color(count: Column) -> Column:
    """The report fill colour of the count's severity band; NULL outside the bands."""
    return _band(count, 1)


def report_subject(title: str, as_of: Column) -> Column:
    """The mail subject: ``title`` followed by the report time to the second."""
    return F.concat(F.lit(title), F.substring_index(as_of.cast("string"), ".", 1))


def base64_unbroken(content: Column) -> Column:
    """Standard base64 with ``=`` padding and no line breaks at any length."""
    return F.regexp_replace(F.base64(content), r"[\r\n]", "")
