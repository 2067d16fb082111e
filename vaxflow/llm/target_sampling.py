"""Drawing documents that resemble a target, by importance resampling.

Texts are described by hashed runs of words.  A run that is more frequent in
the target than in the corpus speaks for a document, a rarer one against it,
and random noise on the scores turns a plain top list into a sample.

Hashing a run costs no joined string.  An Aho-Corasick automaton finds known
words between delimiters and returns their CRC and length; the CRC of a longer
run is composed from those of its neighbouring words.  Words that the automaton
does not know are hashed directly, so its size affects speed alone.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxflow.llm.tables import read_table, stored
from vaxflow.llm.wordhash import chunks, find_words

BUCKETS = 10_000
SEED = 2024
#: Bytes of text one step works on, and the words and word length an automaton takes.
CHUNK_BYTES = 512 << 10
KNOWN_WORDS, KNOWN_WORD_BYTES = 20_000, 63

# Bytes of words, A-Z folded to a-z: letters, digits and all of UTF-8 beyond
# ASCII.  Any other byte becomes a space.
_FOLDED = np.full(256, 0x20, dtype=np.uint8)
_FOLDED[0x80:] = np.arange(0x80, 0x100)
for _first, _last in ("09", "az"):
    _FOLDED[ord(_first):ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)
_FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def _shift_tables() -> np.ndarray:
    """``tables[k][j][b]``: what ``2 ** k`` zero bytes after a text make of the
    byte ``b`` at place ``j`` of its CRC."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], dtype=np.uint32)
    places = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [one[places & 0xFF] ^ (places >> np.uint32(8))]
    for _ in range(31):
        tables.append(_apply(tables[-1], tables[-1]))
    return np.stack(tables)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 0xFF] ^ table[1][(crc >> 8) & 0xFF] ^ table[2][(crc >> 16) & 0xFF] ^ table[3][crc >> 24]


_SHIFTS = _shift_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, right_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts put together, from their CRCs and the second's length."""
    left = left.copy()
    for k in range(int(right_bytes.max(initial=0)).bit_length()):
        longer = (right_bytes >> k) & 1 == 1
        left[longer] = _apply(_SHIFTS[k], left[longer])
    return left ^ right


class WordCodes:
    """CRCs of words, looked up by an automaton over frequent words."""

    def __init__(self):
        self.automaton = None

    def _learn(self, text: bytes) -> None:
        self.automaton = ahocorasick.Automaton()
        words = Counter(word for word in text.split() if len(word) <= KNOWN_WORD_BYTES)
        for word, _ in words.most_common(KNOWN_WORDS):
            self.automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << 6 | len(word))
        self.automaton.make_automaton()

    def crc(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The CRC of each word ``text[start:end]``; words lie between spaces."""
        codes = np.full(len(starts), -1, dtype=np.int64)
        if self.automaton is not None and len(self.automaton):
            hits = np.fromiter(itertools.chain.from_iterable(self.automaton.iter(text.decode("latin-1"))), dtype=np.int64)
            at, payload = hits[::2], hits[1::2]
            codes[np.searchsorted(starts, at - (payload & 63))] = payload >> 6
        unknown = np.flatnonzero(codes < 0)
        codes[unknown] = [zlib.crc32(text[a:b]) for a, b in zip(starts[unknown].tolist(), ends[unknown].tolist())]
        if 2 * len(unknown) > len(codes):
            self._learn(text)
        return codes.astype(np.uint32)


def _features(batches: Iterator[pa.RecordBatch], longest_run: int, buckets: int) -> Iterator[tuple]:
    """Per chunk of rows: the rows, words per row, features per row, and the
    buckets of all features in the order of their rows, one array per run length."""
    known = WordCodes()
    for rows, data, offsets in chunks(batches, "text", CHUNK_BYTES):
        text = np.append(_FOLDED[np.insert(data, offsets[:-1], 0x20)], np.uint8(0x20))
        words = find_words(text, offsets + np.arange(len(offsets)))
        crc, size = known.crc(text.tobytes(), words.starts, words.ends), words.ends - words.starts
        runs, found, counts = crc, [], []
        for length in range(1, longest_run + 1):
            if length > 1:
                spaced = joined_crc(runs[:-1], np.full(max(len(runs) - 1, 0), zlib.crc32(b" "), np.uint32), np.ones(max(len(runs) - 1, 0), np.int64))
                runs = joined_crc(spaced, crc[length - 1:], size[length - 1:])
            count = np.maximum(words.counts() - (length - 1), 0)
            at = np.repeat(words.first[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            found.append((runs[at] % np.uint32(buckets)).astype(np.int64))
            counts.append(count)
        yield rows, words.counts(), counts, found


def bucket_counts(texts: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts; repeats count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for _, _, _, found in _features(batches, longest_run, buckets):
            for features in found:
                total += np.bincount(features, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature adds to a score: a thousand times the logarithm of how
    much more frequent its bucket is in the target, rounded down."""
    ratio = (target + 1.0) * float(corpus.sum() + len(corpus)) / ((corpus + 1.0) * float(target.sum() + len(corpus)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1,
             buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble ``target``.

    Returns every row's ``doc_id``, ``n_features``, ``weight`` (the summed
    gains), ``score`` (weight plus noise that depends on ``seed`` and ``doc_id``
    alone) and ``rank``: 1, 2, 3, ... for drawn rows, NULL for others.  Only
    documents of ``least_words`` words or more can be drawn, and the share is
    taken of their number.  Equal scores go to the smaller ``doc_id``.  A NULL
    text has no words.  Rows that share a ``doc_id`` are drawn one by one; a
    NULL ``doc_id`` gets the noise of an empty one.
    """
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, words, counts, found in _features(batches, longest_run, buckets):
            weight = np.zeros(len(words), dtype=np.int64)
            for count, features in zip(counts, found):
                sums, edges = np.append(0, np.cumsum(gains[features])), np.append(0, np.cumsum(count))
                weight += sums[edges[1:]] - sums[edges[:-1]]
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, (words, sum(counts), weight))],
                                             names=["doc_id", "_words", "n_features", "weight"])

    drawn_number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_number.cast("double") + 0.5) / 4294967296.0)))
    can = F.col("_words") >= least_words
    # Sorting spreads rows over tasks by range, so a row's rank is its place in
    # its task's part plus the rows of all parts before.
    placed = stored(docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {doc_id}, _words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise)
                    .orderBy(can.desc(), F.desc("score"), "doc_id").withColumn("_at", F.monotonically_increasing_id()), "resampling")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    parts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(can).alias("able")).orderBy("_part").collect()
    draw = sum(p.able for p in parts) * percent // 100
    before = dict(zip([p._part for p in parts], np.append(0, np.cumsum([p.rows for p in parts]))[:-1].tolist()))
    offsets = docs.sparkSession.createDataFrame(list(before.items()), "_part long, _before long")
    rank = F.col("_before") + place + 1
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= draw, rank).alias("rank")))


def target_sample(spark: SparkSession, base: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
