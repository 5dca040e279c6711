"""Column names that do not clash."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, lengthened until no column of ``df`` has it."""
    taken = {name.lower() for name in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem
