"""Importance resampling against plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from tests.llm.conftest import prose
from vaxflow.llm import target_sampling
from vaxflow.llm.target_sampling import joined_crc, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(i): chr(i + 32) for i in range(ord("A"), ord("Z") + 1)})


def test_crc_of_joined_texts():
    texts = [b"", b"a", b"word", "größe".encode(), bytes(range(256)) * 5]
    pairs = [(a, b) for a in texts for b in texts]
    left, right = (np.array([zlib.crc32(p[i]) for p in pairs], dtype=np.uint32) for i in (0, 1))
    assert joined_crc(left, right, np.array([len(b) for _, b in pairs])).tolist() == [zlib.crc32(a + b) for a, b in pairs]


def buckets(text: str | None, longest_run: int) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(FOLD))
    runs = [" ".join(words[i:i + k]) for k in range(1, longest_run + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]


def expected(docs: list, target: list, longest_run: int, percent: int) -> list:
    described = [(i, *buckets(text, longest_run)) for i, text in docs]
    corpus, wanted = collections.Counter(), collections.Counter()
    for _, _, found in described:
        corpus.update(found)
    for text in target:
        wanted.update(buckets(text, longest_run)[1])
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + 50) / ((corpus[b] + 1) * (all_wanted + 50)))) for b in range(50)]
    rows = []
    for doc_id, words, found in described:
        number = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((words >= 20, weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 2 ** 32))), doc_id, len(found), weight))
    rows.sort(key=lambda r: (not r[0], -r[1], r[2] is not None, r[2] or 0))
    draw = percent * sum(r[0] for r in rows) // 100
    return [(r[2], r[3], r[4], r[1], place if place <= draw else None) for place, r in enumerate(rows, 1)]


def in_order(rows) -> list:
    return sorted((tuple(-1 if v is None else v for v in r) for r in rows))


@pytest.mark.parametrize("longest_run", [1, 3])
def test_resampling_equals_plain_counting(spark, odd_documents, monkeypatch, longest_run):
    monkeypatch.setattr(target_sampling, "KNOWN_WORDS", 40)
    more = [(100 + i, prose(i % 7, 30 + i) + " A-b C'd\x7fe 10_000 Ünï " * 3, "de", 0, True) for i in range(60)]
    docs = odd_documents.union(spark.createDataFrame(more, odd_documents.schema))
    target = [prose(3, 40), None, "", "ünï"]
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest_run=longest_run, buckets=50)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert in_order(got.collect()) == in_order(expected([(r.doc_id, r.text) for r in docs.collect()], target, longest_run, 30))


def test_documents_like_the_target_are_preferred(spark):
    docs = spark.createDataFrame([(i, " ".join((prose(i % 2, 40) + " ") .split() * 3)) for i in range(400)], "doc_id long, text string")
    drawn = resample(docs, docs.filter("doc_id = 1")).filter("rank IS NOT NULL").collect()
    assert sorted(r.rank for r in drawn) == list(range(1, 41)) and all(r.doc_id % 2 for r in drawn)


def test_empty_tables(spark, odd_documents, no_documents):
    assert resample(no_documents, odd_documents).count() == 0
    assert resample(odd_documents, no_documents).count() == odd_documents.count()
