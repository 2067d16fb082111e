"""Small hand-built campaigns for the rules that are easy to get wrong.
All rows are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest

from tests.conftest import canonical
from vaxflow.functions.columns import frequency_label
from vaxflow.schema import RAW_SCHEMAS, RAW_TABLES

D = dt.date
T = dt.datetime


def make_base(spark, **tables):
    """Write the given raw tables (rows as tuples) and empty ones for the rest."""
    base = tempfile.mkdtemp(prefix="edge-")
    for name in RAW_TABLES:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def batch(bid, amount, vtype="V01", location="X"):
    return (bid, amount, vtype, "M1", T(2021, 1, 1), T(2021, 12, 1), location)


def test_frequency_labels(spark):
    df = spark.createDataFrame([(10.0,), (5.0,), (4.99,), (0.0,), (None,)], "r double")
    assert [r[0] for r in df.select(frequency_label("r")).collect()] == \
        ["very common", "common", "rare", None, None]


def test_salted_join_equals_plain_join(spark):
    from vaxflow.operators.joins import salted_join
    # Made-up rows: key "hot" holds most of the left side, and one key is NULL.
    left = spark.createDataFrame([("hot", i) for i in range(200)] + [("cold", 1), ("cold", 1), (None, 2)],
                                 "k string, v int")
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")], "rk string, w string")
    got = salted_join(left, right, "k", "rk", buckets=8, hot_share=0.1)
    plain = left.join(right, left.k == right.rk)
    assert canonical(got.collect()) == canonical(plain.collect())
