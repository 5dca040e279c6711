"""Helpers for document-store exports, where one document may appear several times.

Rows sharing an ``_id`` are copies of one document.  Removing them is a
shuffle on ``_id``, which spreads evenly however skewed the patients or
devices are; callers filter first so only the rows they need move.  When a
table was already stored once per ``_id`` (see ``sources.ingest``) pass
``unique=True`` and the shuffle disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_id(df: DataFrame, unique: bool = False) -> DataFrame:
    """One row per ``_id``.

    Copies of a document are identical rows, so removing equal rows keeps one
    per ``_id``.  ``distinct`` plans as a hash aggregate on the row itself;
    ``dropDuplicates(["_id"])`` would need a sort-based ``first()`` per text
    column.  ``df`` must hold ``_id`` and only columns of the document.
    """
    if unique:
        return df
    return df.distinct()
