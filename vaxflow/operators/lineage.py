"""Cutting lineage in iterative jobs.

Iterative jobs (graph labels, ranks, multi-hop tracing) checkpoint each
round's result to the shared checkpoint folder, so a lost executor recomputes
one round instead of the whole chain, and plans do not grow with the number
of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxflow.session import checkpoint_root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext checkpoint into the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with a short plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
