"""Removing passages that an earlier document already has.

A window is a run of ``span`` words of one document.  Every word covered by a
window that also starts earlier in the corpus (a smaller ``doc_id``, or the
same document further up) is removed.

Comparing windows means bringing equal ones together.  Sending each window by
itself would multiply the text by ``span``.  Instead each window is assigned
to its *minimiser*, the smallest hash among its runs of ``SEED`` words.
Neighbouring windows mostly share it, so they travel as one string of words
(a super-k-mer) to the minimiser's bucket, and equal windows always reach the
same bucket.  There the windows are sorted, and all but the first of each run
of equals are marked.

Frequent passages do not pile up in one bucket.  Each task marks the repeats
inside its own chunk of text first, and sends on only the first copy.  Word
runs found in many documents of a small sample are never chosen as minimiser
while a window has any other, so text around a frequent passage spreads by
its own words.  A bucket that still gets too many windows is taken apart: its
windows are joined one by one, which Spark can spread over any number of tasks.
Samples steer only where windows meet, never the result.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from vaxflow.llm.tables import read_table, stored
from vaxflow.llm.wordhash import Words, chunks, find_words, flat_bytes

SEED = 4
CHUNK_BYTES = 2 << 20
#: Packed text is most of what this job shuffles, so it is worth a slower level.
PACKING_LEVEL = 9
#: Text a bucket should get, and the bounds of the sample of frequent runs.
BUCKET_BYTES = 8 << 20
SAMPLED_DOCUMENTS = 10_000
FREQUENT_SHARE = 0.005
#: Windows one task compares at most, and the least share of documents from
#: which the windows of each bucket are estimated.
BUCKET_WINDOWS = 4_000_000
MEASURED_SHARE = 0.01
_LATE = np.uint64(1 << 63)


def _pack(*parts) -> bytes:
    raw = pickle.dumps(parts, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", PACKING_LEVEL).compress(raw, asbytes=True)


def _unpack(packed: bytes) -> tuple:
    return pickle.loads(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True))


def _minimisers(words: Words, hashes: np.ndarray, span: int, frequent: np.ndarray) -> np.ndarray:
    """The minimiser of every window, in the order of ``Words.shingles``."""
    seeds, seed_counts = words.shingles(hashes, SEED)
    seeds = seeds >> np.uint64(1)
    if len(frequent) and len(seeds):
        at = np.minimum(np.searchsorted(frequent, seeds), len(frequent) - 1)
        seeds = np.where(frequent[at] == seeds, seeds | _LATE, seeds)
    width = span - SEED + 1
    windows = np.maximum(words.counts() - span + 1, 0)
    if not windows.sum():
        return np.zeros(0, dtype=np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(seeds, width).min(axis=1)
    first = np.cumsum(seed_counts) - seed_counts
    at = np.repeat(first - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
    return least[at]


def _word_ranges(owner: np.ndarray, start: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join windows, sorted by owner and start, into ranges of covered words."""
    opens = np.ones(len(start), dtype=bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (start[1:] > start[:-1] + span)
    first = np.flatnonzero(opens)
    return owner[first], start[first], start[np.append(first[1:], len(start)) - 1] + span if len(start) else start


def _order(doc_id, text_key) -> tuple:
    return doc_id is not None, doc_id if doc_id is not None else 0, text_key


@dataclass
class Windows:
    """All windows of a chunk of rows, as parallel arrays, earliest first.

    ``rows`` are the positions of the chunk's distinct documents, ``names``
    their ids and text keys; ``owner`` is a window's place in both.  ``again``
    marks windows that occur further ahead in the chunk.
    """

    rows: np.ndarray
    names: list[tuple]
    words: Words
    owner: np.ndarray
    start: np.ndarray
    hashes: np.ndarray
    again: np.ndarray
    bucket: np.ndarray
    minimiser: np.ndarray


def _windows(docs: Iterator[pa.RecordBatch], span: int, buckets: int, frequent: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Windows]]:
    """The windows of ``doc_id``, ``text``, ``text_key`` rows, chunk by chunk."""
    for rows, _, _ in chunks(docs, "text", CHUNK_BYTES):
        names = list(zip(rows.column(0).to_pylist(), rows.column(2).to_pylist()))
        # Exact copies of a row are one document; a copy is no repeat of itself.
        by_order = sorted({name: i for i, name in enumerate(names)}.values(), key=lambda i: _order(*names[i]))
        words = find_words(*flat_bytes(rows.column(1).take(pa.array(by_order, pa.int64()))))
        word_hashes = words.hashes()
        hashes, counts = words.shingles(word_hashes, span)
        if not len(hashes):
            continue
        ranked = np.argsort(hashes, kind="stable")
        again = np.zeros(len(hashes), dtype=bool)
        again[ranked[1:]] = hashes[ranked[1:]] == hashes[ranked[:-1]]
        minimiser = _minimisers(words, word_hashes, span, frequent)
        yield rows, Windows(
            np.array(by_order), [names[i] for i in by_order], words, np.repeat(np.arange(len(by_order)), counts),
            np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts), hashes, again,
            (minimiser % np.uint64(buckets)).astype(np.int64), minimiser)


def _large_buckets(docs: DataFrame, documents: int, span: int, buckets: int, frequent: np.ndarray, most: int) -> np.ndarray:
    """Buckets expected to get more than ``most`` windows, by a sample.

    There are at most as many as ``most`` fits into the windows of all texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, w in _windows(batches, span, buckets, frequent):
            bucket, n = np.unique(w.bucket[~w.again], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(n, pa.int64())], names=["bucket", "n"])

    share = min(1.0, max(MEASURED_SHARE, SAMPLED_DOCUMENTS / max(documents, 1)))
    found = (docs.sample(share, seed=12).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
             .filter(F.col("n") > most * share).select("bucket").toArrow())
    return np.sort(found.column(0).to_numpy()) if found.num_rows else np.zeros(0, dtype=np.int64)


def _send(docs: DataFrame, span: int, buckets: int, frequent: np.ndarray, large: np.ndarray) -> DataFrame:
    """One row per chunk and bucket: super-k-mers, and repeats already found.

    Windows of ``large`` buckets are left to ``_mark_singly``.
    """
    schema = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("packed", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, w in _windows(batches, span, buckets, frequent):
            words, owner, start = w.words, w.owner, w.start
            fresh = np.flatnonzero(~w.again & ~np.isin(w.bucket, large))
            breaks = np.ones(len(fresh), dtype=bool)
            breaks[1:] = (np.diff(fresh) != 1) | (np.diff(owner[fresh]) != 0) | (w.minimiser[fresh[1:]] != w.minimiser[fresh[:-1]])
            head = fresh[breaks]
            tail = fresh[np.append(np.flatnonzero(breaks)[1:], len(fresh))[:len(head)] - 1]
            bucket = w.bucket[head]
            from_byte = words.starts[words.first[owner[head]] + start[head]]
            to_byte = words.ends[words.first[owner[tail]] + start[tail] + span - 1]
            found = np.flatnonzero(w.again)
            seen = _word_ranges(owner[found], start[found], span)
            seen_bucket = seen[0] % buckets
            out_bucket, out = [], []
            by_bucket = np.argsort(bucket, kind="stable")
            every = np.union1d(bucket, seen_bucket)
            cuts = np.searchsorted(bucket[by_bucket], every), np.searchsorted(bucket[by_bucket], every, side="right")
            text = words.data.tobytes()
            for b, lo, hi in zip(every.tolist(), *(c.tolist() for c in cuts)):
                mine, local = by_bucket[lo:hi], np.flatnonzero(seen_bucket == b)
                used, index = np.unique(np.concatenate([owner[head[mine]], seen[0][local]]), return_inverse=True)
                out_bucket.append(b)
                out.append(_pack([w.names[i] for i in used.tolist()], index[:len(mine)].astype(np.int32),
                                 start[head[mine]].astype(np.int32),
                                 b"\n".join([text[i:j] for i, j in zip(from_byte[mine].tolist(), to_byte[mine].tolist())]),
                                 (to_byte - from_byte)[mine].astype(np.int32),
                                 index[len(mine):].astype(np.int32), seen[1][local], seen[2][local]))
            yield pa.RecordBatch.from_arrays([pa.array(out_bucket, pa.int64()), pa.array(out, pa.binary())], names=schema.names)

    return docs.mapInArrow(run, schema)


def _mark_singly(docs: DataFrame, span: int, buckets: int, frequent: np.ndarray, large: np.ndarray) -> DataFrame:
    """As ``_mark``, for the windows of ``large`` buckets.

    Each window is a row of its own, so no bucket has to fit into a task, and
    adaptive execution splits the join where one window is very frequent.
    """
    names = [docs.schema["doc_id"], T.StructField("text_key", T.LongType())]
    schema = T.StructType([*names, T.StructField("start", T.LongType()), T.StructField("window", T.LongType())])
    marked = T.StructType([*names, T.StructField("ranges", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, w in _windows(batches, span, buckets, frequent):
            mine = np.flatnonzero(~w.again & np.isin(w.bucket, large))
            at = pa.array(w.rows[w.owner[mine]], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column(0).take(at), rows.column(2).take(at), pa.array(w.start[mine], pa.int64()),
                                              pa.array(w.hashes[mine].view(np.int64))], names=schema.names)

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = batch.column(2).to_numpy()
            pairs = np.stack([start, start + span], axis=1).astype("<i8")
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(start), [None, pa.py_buffer(pairs.tobytes())])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed.cast(pa.binary())], names=marked.names)

    windows = stored(docs.mapInArrow(run, schema), "repeated-passages")
    place = F.struct("doc_id", "text_key", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return windows.join(first, "window").filter(place != F.col("first")).select("doc_id", "text_key", "start").mapInArrow(ranges, marked)


def _hash_windows(texts: list[bytes], lengths: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes of super-k-mers, a bounded amount of text at a time.

    ``texts`` holds the super-k-mers one per line; ``lengths`` is that of each.
    """
    hashes, counts, held, size, at = [], [], [], 0, 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text) + 1
        if size < CHUNK_BYTES and i + 1 < len(texts):
            continue
        ends = np.cumsum(lengths[at:at + size].astype(np.int64) + 1)
        ends = ends[:np.searchsorted(ends, size) + 1]
        words = find_words(np.frombuffer(b"\n".join(held) + b"\n", dtype=np.uint8), np.concatenate([[0], ends]))
        found = words.shingles(words.hashes(), span)
        hashes.append(found[0])
        counts.append(found[1])
        held, size, at = [], 0, at + len(ends)
    return np.concatenate(hashes), np.concatenate(counts)


def _mark(sent: DataFrame, doc_id: T.StructField, span: int) -> DataFrame:
    """Per bucket, the word ranges of windows that start earlier elsewhere."""
    schema = T.StructType([doc_id, T.StructField("text_key", T.LongType()), T.StructField("ranges", T.BinaryType())])
    id_type = to_arrow_type(doc_id.dataType)

    def run(table: pa.Table) -> pa.Table:
        parts = [_unpack(p.as_py()) for p in table.column("packed")]
        names = sorted({name for part in parts for name in part[0]}, key=lambda name: _order(*name))
        rank = {name: i for i, name in enumerate(names)}
        places = [np.array([rank[name] for name in part[0]], dtype=np.int64) for part in parts]
        owner = np.concatenate([place[part[1]] for place, part in zip(places, parts)])
        begin = np.concatenate([part[2] for part in parts]).astype(np.int64)
        marked = [np.concatenate([place[part[5]] for place, part in zip(places, parts)]),
                  np.concatenate([part[6] for part in parts]), np.concatenate([part[7] for part in parts])]
        if len(owner):
            windows, counts = _hash_windows([part[3] for part in parts if len(part[1])], np.concatenate([part[4] for part in parts]), span)
            of = np.repeat(owner, counts)
            start = np.arange(len(windows)) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
            ranked = np.lexsort((start, of, windows))
            windows, of, start = windows[ranked], of[ranked], start[ranked]
            new = np.ones(len(windows), dtype=bool)
            new[1:] = windows[1:] != windows[:-1]
            first = np.flatnonzero(new)[np.cumsum(new) - 1]
            later = np.flatnonzero((of != of[first]) | (start != start[first]))
            later = later[np.lexsort((start[later], of[later]))]
            marked = [np.concatenate(x) for x in zip(marked, _word_ranges(of[later], start[later], span))]
        by_owner = np.argsort(marked[0], kind="stable")
        owners, at = np.unique(marked[0][by_owner], return_index=True)
        pairs = np.stack([marked[1][by_owner], marked[2][by_owner]], axis=1).astype("<i8")
        ranges = [pairs[a:b].tobytes() for a, b in zip(at.tolist(), [*at[1:].tolist(), len(pairs)])]
        owners = [names[i] for i in owners.tolist()]
        return pa.table([pa.array([name[0] for name in owners], id_type), pa.array([name[1] for name in owners], pa.int64()),
                         pa.array(ranges, pa.binary())], names=schema.names)

    return sent.groupBy("bucket").applyInArrow(run, schema)


def _frequent_runs(docs: DataFrame, documents: int) -> np.ndarray:
    """Runs of ``SEED`` words in many documents of a sample, sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in chunks(batches, "text"):
            words = find_words(data, offsets)
            seeds, counts = words.shingles(words.hashes(), SEED)
            owner = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((owner, seeds))
            seeds, owner = seeds[order] >> np.uint64(1), owner[order]
            keep = np.ones(len(seeds), dtype=bool)
            keep[1:] = (seeds[1:] != seeds[:-1]) | (owner[1:] != owner[:-1])
            found, n = np.unique(seeds[keep], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["run", "n"])

    share = min(1.0, SAMPLED_DOCUMENTS / max(documents, 1))
    least = max(8, int(FREQUENT_SHARE * min(documents, SAMPLED_DOCUMENTS)))
    found = (docs.select("text").sample(share, seed=11).mapInArrow(run, "run long, n long")
             .groupBy("run").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).select("run").toArrow())
    return np.sort(found.column(0).to_numpy().view(np.uint64)) if found.num_rows else np.zeros(0, dtype=np.uint64)


def remove_repeated_passages(docs: DataFrame, span: int = 20, bucket_windows: int = BUCKET_WINDOWS) -> DataFrame:
    """Documents without the passages that start earlier in the corpus.

    Returns one row per input row: ``doc_id``, ``n_words`` before, the number
    removed, and ``kept_text``, the other words joined by one space.  NULL and
    empty texts have no words.  Rows that share a ``doc_id`` are told apart by
    their text; exact copies of a row get the same result.  Rows without a
    ``doc_id`` count as the earliest.  ``bucket_windows`` bounds what one task
    compares; it doesn't change the result.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    size, documents = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
    buckets = max(8, -(-size // BUCKET_BYTES))
    frequent = _frequent_runs(docs, documents)
    large = _large_buckets(keyed, documents, span, buckets, frequent, bucket_windows)
    marked = _mark(_send(keyed, span, buckets, frequent, large), docs.schema["doc_id"], span)
    if len(large):
        marked = marked.union(_mark_singly(keyed, span, buckets, frequent, large))
    ranges = marked.groupBy(F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key")) \
        .agg(F.collect_list("ranges").alias("ranges"))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text", CHUNK_BYTES):
            text, edges = data.tobytes(), offsets.tolist()
            before, removed, kept = [], [], []
            for i, found in enumerate(rows.column(2).to_pylist()):
                words = text[edges[i]:edges[i + 1]].split()
                before.append(len(words))
                if found:
                    out = np.zeros(len(words) + 1, dtype=np.int64)
                    for a, b in np.frombuffer(b"".join(found), "<i8").reshape(-1, 2).tolist():
                        out[a] += 1
                        out[b] -= 1
                    words = [words[j] for j in np.flatnonzero(np.cumsum(out[:-1]) == 0).tolist()]
                removed.append(before[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(before, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(kept, pa.binary()).cast(pa.string())], names=schema.names)

    same = F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("text_key") == F.col("marked_key"))
    return keyed.join(ranges, same, "left").select("doc_id", "text", "ranges").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Per document: words, words removed, and a digest of what is kept."""
    return remove_repeated_passages(read_table(spark, base, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
