"""tidewatch: snapshot-based change detection and reporting on Spark.

The library flattens operational tables into a keyed view, compares that view
with the previous stored snapshot field by field, applies business rules to the
changes, keeps an append-only change log and turns it into an old/new report.
Every operator is a ``DataFrame -> DataFrame`` function; the only modules doing
I/O are :mod:`tidewatch.sources` and :mod:`tidewatch.streaming`.

The ready-made configuration tracks vessel, voyage and departure changes of
open ocean-export shipments (:data:`tidewatch.spec.SHIPMENTS`).
"""

from tidewatch.spec import SHIPMENTS, ChangeSpec

__all__ = ["ChangeSpec", "SHIPMENTS"]
