"""Long-to-wide reshaping for reports that are read as grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_wide(df: DataFrame, row: str | Sequence[str], column: str, value: str, values: Sequence, fill=None) -> DataFrame:
    """One row per ``row`` key and one column per entry of ``values`` holding the mean ``value``.

    ``values`` is given explicitly so Spark does not scan the data to find
    the pivot columns; absent cells are ``fill`` (null by default).
    """
    rows = [row] if isinstance(row, str) else list(row)
    wide = df.groupBy(*rows).pivot(column, list(values)).agg(F.avg(value))
    if fill is not None:
        wide = wide.fillna(fill, subset=[str(v) for v in values])
    return wide
