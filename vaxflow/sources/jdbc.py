"""Reading a query against an outside relational database as a partitioned
Spark table.

The query runs as a derived table; when a numeric or date partition column
and its bounds are given, Spark opens ``num_partitions`` connections, each
reading one stride of the column, instead of pulling everything through one
connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(url: str, query: str, *, partition_column: str | None = None,
                 lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                 fetch_size: int = 10_000, properties: dict | None = None) -> dict[str, str]:
    """Options for Spark's JDBC source reading ``query`` as a table."""
    opts = {"url": url, "dbtable": f"({query}) AS source_query", "fetchsize": str(fetch_size)}
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower_bound),
                     "upperBound": str(upper_bound), "numPartitions": str(num_partitions)})
    opts.update({k: str(v) for k, v in (properties or {}).items()})
    return opts


def jdbc_query_source(spark: SparkSession, url: str, query: str, **kwargs) -> DataFrame:
    """The result of ``query`` on the database at ``url`` as a DataFrame.

    Credentials go in ``properties`` (for example ``user`` and ``password``
    taken from the environment of the job), never in code.
    """
    return spark.read.format("jdbc").options(**jdbc_options(url, query, **kwargs)).load()
