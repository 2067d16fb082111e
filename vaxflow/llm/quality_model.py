"""A document quality classifier over text statistics.

Boosted trees score each whole text from counts that need no dictionary:
kinds of characters, word and line lengths, and how much of the text repeats.
The model is fitted on a bounded sample of the labelled documents; every
document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.llm.boosted_trees import fit
from vaxflow.llm.tables import read_table
from vaxflow.llm.wordhash import chunks, find_words, segment_unique

#: Labelled documents the model is fitted on, at most (about).
TRAINING_DOCUMENTS = 20_000

#: Kinds of bytes that are counted, as a share of the text.
BYTE_KINDS = {
    "lower case": b"abcdefghijklmnopqrstuvwxyz", "upper case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
    "white space": b" \t\n\r\x0b\x0c", "line ends": b"\n", "stops": b".,;:", "cries": b"!?", "quotes": b"\"'`()",
    "symbols": b"#*$%&|<>", "joins": b"-_/=+@\\^~[]{}", "other scripts": bytes(range(128, 256)),
}
_KINDS = np.zeros((len(BYTE_KINDS), 256), dtype=bool)
for _row, _members in zip(_KINDS, BYTE_KINDS.values()):
    _row[list(_members)] = True


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features per document; an empty text gives zeros."""
    def per_document(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    size = np.diff(offsets)
    kinds = [per_document(kind[data]) / np.maximum(size, 1) for kind in _KINDS]
    words = find_words(data, offsets)
    hashes, count = words.hashes(lower=True), words.counts()
    lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])[words.first]
    _, distinct = segment_unique(hashes, count)
    runs, run_count = words.shingles(hashes, 3)
    _, distinct_runs = segment_unique(runs, run_count)
    lines = per_document(data == 10) + (size > 0)
    some = np.maximum(count, 1)
    return np.stack([*kinds, np.log1p(count), np.diff(lengths) / some, distinct / np.sqrt(some), distinct / some,
                     distinct_runs / np.maximum(run_count, 1), count / np.maximum(lines, 1)], axis=1)


NO_TEXT = np.zeros(0, dtype=np.uint8), np.zeros(2, dtype=np.int64)


def _statistics_frame(docs: DataFrame) -> DataFrame:
    schema = T.StructType([T.StructField("label", T.IntegerType()), T.StructField("x", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column(1), pa.array(list(text_statistics(data, offsets)), pa.list_(pa.float64()))],
                                             names=schema.names)

    return docs.select("text", "label").mapInArrow(run, schema)


def score_quality(docs: DataFrame, labels: DataFrame, training: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The chance that each document's quality label is 1.

    ``labels`` has ``doc_id`` and ``quality`` and holds the documents to learn
    from.  Returns ``doc_id`` and ``score``, one row per input row.  NULL and
    empty texts are scored like any other; without usable labels every score
    is one half.
    """
    usable = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, training / max(usable.count(), 1))
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    learned = _statistics_frame(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toArrow()
    x = np.array(learned.column("x").to_pylist(), dtype=float).reshape(learned.num_rows, len(text_statistics(*NO_TEXT)[0]))
    model = fit(x, learned.column("label").to_numpy().astype(float))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.probability(text_statistics(data, offsets)))],
                                             names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned without a held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(read_table(spark, base, "documents"), read_table(spark, base, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
