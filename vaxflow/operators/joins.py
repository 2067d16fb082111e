"""Join helpers.

Dimension tables (stations, symptoms, vaccine types, shift ids) are
broadcast only after their size has been checked; beyond the bound the join
is left to Spark's planner, which shuffles both sides and lets adaptive
execution split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension table may have and still be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``max_rows`` rows, else ``df``.

    The check runs ``limit(max_rows + 1).count()``, which stops reading as
    soon as the bound is passed.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def salted_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                buckets: int = 32, hot_share: float = 0.01) -> DataFrame:
    """Inner equi-join that splits hot keys across ``buckets`` tasks.

    Keys holding at least ``hot_share`` of the left rows are found with one
    partial aggregation; there are at most ``1 / hot_share`` of them, so the
    list is broadcast.  Left rows of a hot key get a salt from a hash of the
    row, and the right rows of that key are copied once per salt, so one
    key's rows no longer land in a single task.  Other keys join as usual
    (salt 0).  The result equals the plain join, without the salt column.  ``left`` is
    read several times, so it should be a stored table or a checkpoint.
    """
    hot = (left.groupBy(F.col(left_key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
           .filter(F.col("_n") >= hot_share * left.count())
           .select("_hot_key", F.lit(True).alias("_is_hot")))
    hot = F.broadcast(hot)
    salted_left = (left.join(hot, F.col(left_key) == F.col("_hot_key"), "left")
                   .withColumn("_salt", F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*left.columns), F.lit(buckets)))
                               .otherwise(F.lit(0)).cast("long"))
                   .drop("_hot_key", "_is_hot"))
    salts = F.when(F.col("_is_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<long>")) \
        .otherwise(F.array(F.lit(0).cast("long")))
    salted_right = (right.join(hot, F.col(right_key) == F.col("_hot_key"), "left")
                    .withColumn("_rsalt", F.explode(salts))
                    .drop("_hot_key", "_is_hot"))
    return (salted_left.join(salted_right, (F.col(left_key) == F.col(right_key))
                             & (F.col("_salt") == F.col("_rsalt")))
            .drop("_salt", "_rsalt"))
