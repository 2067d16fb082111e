"""Finding benchmark items inside training documents.

A short test item makes up a tiny part of a long document, so their MinHash
sketches hardly ever agree.  Items are therefore partitioned by size, and each
size class is searched in pieces of documents of about that size: for items of
up to ``4 * s`` shingles, every run of five neighbouring blocks of ``s``
shingles.  Any occurrence lies inside one such run and makes up a good part of
it.  Block minima of a larger class come from those of the class below, so all
classes together cost little more than one.

A document and an item that agree in any minimum are compared exactly: the
share of the item's distinct five-word shingles that the whole document has.
Words are compared in lower case and without ASCII punctuation.

Items of five words or fewer are too short for minima.  They are looked up as
one run of all their words.

Items are looked up from an index that every task holds.  Its size is bounded:
a larger benchmark is searched in several blocks, each against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.llm.tables import read_table
from vaxflow.llm.wordhash import Words, chunks, find_words, flat_bytes, mix, segment_unique

HASHES = 32
SMALLEST_BLOCK = 2
#: Shingles of benchmark items that one index may hold (8 bytes each).
INDEX_SHINGLES = 1_000_000
CHUNK_BYTES = 1 << 20

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _minhash_values(shingles: np.ndarray) -> np.ndarray:
    """``HASHES`` independent 32-bit hashes of every shingle, one row each."""
    return np.stack([(shingles * m >> np.uint64(32)).astype(np.uint32) for m in _MULTIPLIERS])


class ItemIndex:
    """Minimum hashes of benchmark items, by size class, with their shingles."""

    def __init__(self, ids: list, texts: pa.Array, k: int):
        data, offsets = flat_bytes(texts)
        words = find_words(_PLAIN[data], offsets)
        hashes = words.hashes()
        shingles, lengths = words.shingles(hashes, k)
        values, sizes = segment_unique(shingles, lengths)
        self.ids, self.k = ids, k
        self.sets = np.split(values, np.cumsum(sizes)[:-1])
        self.short: dict[int, dict[int, list[int]]] = {}
        for n in range(1, k + 1):
            runs, counts = words.shingles(hashes, n)
            for i in np.flatnonzero(words.counts() == n).tolist():
                self.sets[i] = runs[counts[:i].sum():][:1]
                self.short.setdefault(n, {}).setdefault(int(self.sets[i][0]), []).append(i)
        self.classes: dict[int, list] = {}
        for i in np.flatnonzero(lengths > 1).tolist():
            block = SMALLEST_BLOCK
            while 4 * block < lengths[i]:
                block *= 2
            self.classes.setdefault(block, []).append((i, _minhash_values(self.sets[i]).min(axis=1)))
        for block, items in self.classes.items():
            numbers, minima = np.array([i for i, _ in items]), np.stack([m for _, m in items], axis=1)
            order = np.argsort(minima, axis=1)
            seen = np.zeros((HASHES, 1 << 16), dtype=bool)
            seen[np.arange(HASHES)[:, None], minima & 0xFFFF] = True
            self.classes[block] = (np.take_along_axis(minima, order, axis=1), numbers[order], seen)

    def _candidates(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Blocks and items that agree in a minimum, with the block size."""
        blocks = _minhash_values(shingles)
        size, top = 1, max(self.classes)
        while size < top:
            if blocks.shape[1] % 2:
                blocks = np.concatenate([blocks, np.full((HASHES, 1), 0xFFFFFFFF, np.uint32)], axis=1)
            blocks = np.minimum(blocks[:, 0::2], blocks[:, 1::2])
            size *= 2
            if size not in self.classes:
                continue
            runs = blocks.copy()
            for j in range(1, min(5, blocks.shape[1])):
                np.minimum(runs[:, :-j], blocks[:, j:], out=runs[:, :-j])
            minima, numbers, seen = self.classes[size]
            for h in range(HASHES):
                near = np.flatnonzero(seen[h][runs[h] & 0xFFFF])
                low = np.searchsorted(minima[h], runs[h][near])
                many = np.searchsorted(minima[h], runs[h][near], side="right") - low
                at = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
                yield np.repeat(near, many), numbers[h][at], size

    def _short_items(self, words: Words, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        found = set()
        for n, items in self.short.items():
            runs, counts = words.shingles(hashes, n)
            hits = np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64)))
            for d, value in zip(np.searchsorted(np.cumsum(counts), hits, side="right").tolist(), runs[hits].tolist()):
                found.update((d, i, 1) for i in items[value])
        return sorted(found)

    def search(self, data: np.ndarray, offsets: np.ndarray, share: float) -> list[tuple[int, int, int]]:
        """(document, item, shared shingles) for every item found."""
        words = find_words(_PLAIN[data], offsets)
        hashes = words.hashes()
        short = self._short_items(words, hashes)
        shingles, counts = words.shingles(hashes, self.k)
        if not len(shingles) or not self.classes:
            return short
        ends = np.cumsum(counts)
        owner = np.repeat(np.arange(len(counts)), counts)
        pairs = set()
        for block, item, size in self._candidates(shingles):
            first = owner[np.minimum(block * size, len(owner) - 1)]
            last = owner[np.minimum(block * size + size - 1, len(owner) - 1)]
            pairs.update(zip(first.tolist(), item.tolist()))
            for d, d_last, i in zip(*(x[first != last].tolist() for x in (first, last, item))):
                pairs.update((other, i) for other in range(d + 1, d_last + 1))
        found, at, have = [], -1, None
        for d, i in sorted(pairs):
            if d != at:
                at, have = d, np.sort(shingles[ends[d] - counts[d]:ends[d]])
            if len(have):
                wanted = self.sets[i]
                shared = int(np.count_nonzero(have[np.minimum(np.searchsorted(have, wanted), len(have) - 1)] == wanted))
                if shared >= share * len(wanted):
                    found.append((d, i, shared))
        return short + found


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, k: int = 5, share: float = 0.8) -> DataFrame:
    """Every (document, item) where the document holds most of the item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``item_id``, the number of the item's
    shingles found, how many it has, and their ratio, which is at least
    ``share``.  An item of up to ``k`` words counts as one shingle, so all of
    it has to occur.  NULL and empty texts match nothing.
    """
    schema = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"], T.StructField("found_shingles", T.LongType()),
                           T.StructField("item_shingles", T.LongType()), T.StructField("containment", T.DoubleType())])
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    words = items.agg(F.coalesce(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))), F.lit(0))).first()[0]
    blocks = max(1, -(-words // INDEX_SHINGLES))
    found = None
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex(own.column(0).to_pylist(), pa.concat_arrays([pa.array([], pa.string()), *own.column(1).cast(pa.string()).chunks]), k))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            items = index.value
            for rows, data, offsets in chunks(batches, "text", CHUNK_BYTES):
                hits = items.search(data, offsets, share)
                sizes = [len(items.sets[i]) for _, i, _ in hits]
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array([d for d, _, _ in hits], pa.int64())),
                    pa.array([items.ids[i] for _, i, _ in hits], item_type),
                    pa.array([n for _, _, n in hits], pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array([n / size for (_, _, n), size in zip(hits, sizes)], pa.float64())], names=schema.names)

        item_type = own.schema.field(0).type
        part = docs.select("doc_id", "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the corpus, one row per document and item."""
    return contaminated_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
