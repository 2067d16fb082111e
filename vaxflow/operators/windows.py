"""Window operators.

Windows partitioned by a key shuffle once on that key.  Windows with no
partition key run in a single task, so they are only used after the data
has been reduced to one row per day, shift or similar small set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Rows holding the largest non-NULL ``order`` value of their key, ties kept.

    Rows with a NULL ``order`` never qualify.  ``rank() == 1`` lets Catalyst
    apply its window group limit, so each task keeps only the leading rows
    of a key before the final filter.
    """
    keys = _cols(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (df.filter(F.col(order).isNotNull())
            .withColumn("_rank", F.rank().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def share_of_group(value: str | Column, key: str | Sequence[str]) -> Column:
    """``value`` as a percentage of its group's total."""
    v = F.col(value) if isinstance(value, str) else value
    return F.lit(100.0) * v / F.sum(v).over(Window.partitionBy(*_cols(key)))


def running_total(value: str | Column, order: str | Sequence[str],
                  partition: str | Sequence[str] | None = None) -> Column:
    """Cumulative sum of ``value`` in ``order`` (within ``partition``)."""
    v = F.col(value) if isinstance(value, str) else value
    w = Window.orderBy(*_cols(order))
    if partition:
        w = Window.partitionBy(*_cols(partition)).orderBy(*_cols(order))
    return F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def sequence_id(df: DataFrame, order: str | Sequence[str] | Sequence[Column], name: str = "id",
                start: int = 0) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ``order``, without gaps.

    Runs in one task: use on reduced data only (distinct shifts and the like).
    """
    w = Window.orderBy(*([order] if isinstance(order, (str, Column)) else list(order)))
    return df.withColumn(name, (F.row_number().over(w) - 1 + start).cast("int"))


def place_in_group(df: DataFrame, group: Sequence[str], coarse: str, fine: str | Sequence[str], name: str) -> DataFrame:
    """Number each group's rows 0, 1, ... by ``coarse``, then by ``fine``.

    Rows are numbered within one ``coarse`` value, and the rows before it come
    from counts per value.  So a group that holds a third of all rows is spread
    over as many tasks as it has ``coarse`` values.  Rows with a NULL group key
    or ``coarse`` value are left out.
    """
    counts = df.groupBy(*group, coarse).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy(coarse).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*group, coarse, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy(*group, coarse).orderBy(*_cols(fine)))
    return (df.withColumn("_within", within).join(before, [*group, coarse])
            .withColumn(name, F.col("_before") + F.col("_within") - 1).drop("_before", "_within"))


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """At most ``k`` rows per group, first by ``order``."""
    w = Window.partitionBy(*_cols(group)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")
