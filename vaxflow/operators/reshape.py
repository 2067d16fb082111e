"""Long-to-wide reshapes with an explicit column list, so the output schema
does not depend on the data and Spark needs no extra job to find the
distinct pivot values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_mean(df: DataFrame, index: str | Sequence[str], column: str, value: str,
               values: Sequence[str]) -> DataFrame:
    """Numeric cross-tab: mean of ``value`` per index row and pivot column."""
    idx = [index] if isinstance(index, str) else list(index)
    return df.groupBy(*idx).pivot(column, list(values)).agg(F.avg(value))


def pivot_labels(df: DataFrame, index: str | Sequence[str], column: str, value: str,
                 values: Sequence[str]) -> DataFrame:
    """One text value per cell (the largest when several exist)."""
    idx = [index] if isinstance(index, str) else list(index)
    return df.groupBy(*idx).pivot(column, list(values)).agg(F.max(value))
