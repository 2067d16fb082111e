"""The corpus pipeline stage by stage, on made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

KEY = "ghp_" + "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5P6q7R8"  # Made up, opens nothing.
ITEM = prose(900, 30)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents to drop and to keep, repeated and missing ids, a clashing column."""
    texts = {1: prose(1, 200), 2: prose(1, 199) + " edited", 3: "too short", 4: None, 5: f"{prose(5, 100)} {ITEM} {prose(6, 100)}",
             6: f"{prose(7, 100)} key: {KEY} {prose(8, 100)}", 7: "", 8: prose(9, 3_000)}
    rows = [*texts.items(), (9, prose(10, 100)), (9, prose(11, 100)), (None, prose(12, 100)), (None, prose(12, 100))]
    base = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, text, "en", "web", len(text or ""), -1) for i, text in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def stages(spark, base):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base).cache()
        yield name, docs


def test_each_stage_takes_effect(spark, corpus):
    seen = dict(stages(spark, corpus))
    ids = {name: sorted((r.doc_id for r in docs.select("doc_id").collect()), key=lambda i: (i is None, i)) for name, docs in seen.items()}
    assert ids["quality rules"] == [1, 2, 5, 6, 8, 9, 9, None, None]
    assert ids["near duplicates"] == [1, 5, 6, 8, 9, None, None]
    assert ids["benchmark contamination"] == ids["secrets"] == [1, 6, 8, 9, None, None]
    assert seen["secrets"].columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    clean = {r.doc_id: r for r in seen["secrets"].collect()}
    assert KEY not in clean[6].text and prose(8, 100) in clean[6].text
    assert all(r.n_chars == len(r.text) for r in clean.values()) and clean[8].text == prose(9, 3_000)
    packed = seen["packing"].collect()
    assert {r.doc_id for r in packed} == {1, 6, 8, 9, None}
    assert all(r.offset + r.length <= 2048 for r in packed)


def test_no_documents(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{corpus}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
