"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaxflow.session import new_run_folder


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Later steps then read the finished rows instead of computing them again,
    also after an executor is lost.  Each call writes to a folder of its own.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
