"""Prepare a text corpus for training: filter, de-duplicate, clean and pack.

Each stage takes the documents its predecessor kept and applies its decision:

1. documents the quality rules reject are dropped;
2. of every group of near duplicates, one document stays;
3. documents that hold an item of the benchmark are dropped;
4. credentials in texts are replaced by a mark;
5. what is left is packed into token sequences.

The rules judge each row by itself.  After that dropping goes by ``doc_id``:
rows that share one share its fate, and rows without one stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.contamination import contaminated_documents
from vaxflow.llm.near_duplicates import near_duplicate_groups
from vaxflow.llm.packing import pack_documents
from vaxflow.llm.quality_rules import good_documents
from vaxflow.llm.secrets import redact_secrets
from vaxflow.llm.tables import read_table, stored
from vaxflow.operators.joins import small_side


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``dropped``; texts are shuffled only if these are many."""
    ids = stored(dropped.select("doc_id").distinct(), "dropped-documents")
    return docs.join(small_side(ids), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return good_documents(docs, read_table(spark, base, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Also leaves one row of rows that share a ``doc_id``."""
    groups = stored(near_duplicate_groups(docs), "near-duplicate-groups")
    repeated = groups.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    if not repeated.isEmpty():
        docs = docs.filter("doc_id IS NULL").union(docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))
    return _without(docs, groups.filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return _without(docs, contaminated_documents(docs, read_table(spark, base, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Also sets ``n_chars``, where there is one, to the new length."""
    clean = redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark contamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Run all stages over ``<base>/documents.parquet``; returns the packing."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"corpus-{name.replace(' ', '-')}")
    return docs
