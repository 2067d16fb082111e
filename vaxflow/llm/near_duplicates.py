"""Near-duplicate groups from fast similarity sketches.

Each document is the set of its word shingles.  The sketch of a set has a
fixed number of coordinates filled in rounds: every shingle is hashed to one
coordinate and offers its hash, the smallest offer wins, and rounds repeat
until every coordinate is filled.  After as many rounds as there are
coordinates, round ``n + i`` sends every shingle to coordinate ``i``, so even
a one-shingle set fills them all.  Two sets agree in a coordinate with a
chance equal to their Jaccard similarity, with the concentration of
independent samples, and most documents need only a round or two.

Groups are found without listing all pairs of similar documents:

1. documents with the same shingle set form a class and go on as one;
2. sketches are cut into bands, and classes that agree in a band meet;
3. a class with too many shingles that no other class has can't be similar
   to any, and drops out; of the others, the one with the fewest becomes the
   centre of its bucket (for edited copies, the text nearest to the original);
4. each class is compared on the full sets with the centre it meets most
   often, and linked if similar enough;
5. classes that share a bucket with another group are compared with every
   class of another group, unless the order of their shingles by frequency
   already rules the pair out.

No pair that met in a band stays open unless both are already in one group.
A pair at the threshold meets in no band with a chance below 4 in a million;
more similar pairs sooner meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaxflow.llm.tables import read_table, stored
from vaxflow.llm.wordhash import chunks, find_words, mix, segment_unique
from vaxflow.operators.graphs import connected_components

BANDS, ROWS = 32, 5
UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct ``k``-word shingles, as sorted 64-bit hashes.

    A-Z count as a-z.  A document of fewer words is one shingle of them all.
    """
    words = find_words(data, offsets)
    hashes = words.hashes(lower=True)
    values, counts = words.shingles(hashes, k)
    short = np.flatnonzero((counts == 0) & (words.counts() > 0))
    if len(short):
        whole = []
        for d in short.tolist():
            value = np.array([words.first[d + 1] - words.first[d]], dtype=np.uint64)
            for h in hashes[words.first[d]:words.first[d + 1]]:
                value = mix(value ^ h)
            whole.append(value[0])
        values = np.insert(values, np.cumsum(counts)[short], np.array(whole, dtype=np.uint64))
        counts[short] = 1
    return segment_unique(values, counts)


def similarity_sketch(values: np.ndarray, counts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``size`` coordinates per set; empty sets stay unfilled."""
    sketch = np.full(len(counts) * size, UNFILLED)
    owner = np.repeat(np.arange(len(counts)), counts)
    for turn in range(2 * size):
        h = mix(values + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        if turn < size:
            place = ((h & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - size
        np.minimum.at(sketch, owner * size + place, (h >> np.uint64(24)) | np.uint64(turn << 40))
        open_sets = (sketch.reshape(-1, size) == UNFILLED).any(axis=1)
        going = open_sets[owner]
        values, owner = values[going], owner[going]
        if not len(values):
            break
    return sketch.reshape(-1, size)


def _sum_per_set(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def sketch_documents(docs: DataFrame, k: int) -> DataFrame:
    """Per document: set size, set fingerprint and band hashes."""
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()),
        T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
        T.StructField("bands", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            values, counts = shingle_sets(data, offsets, k)
            sketch = similarity_sketch(values, counts)
            bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(sketch), axis=0)
            for j in range(ROWS):
                bands = mix(bands ^ sketch[:, j::ROWS])
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array(counts, pa.int64()),
                pa.array(_sum_per_set(mix(values), counts).view(np.int64)),
                pa.array(_sum_per_set(mix(values ^ np.uint64(0x5851F42D4C957F2D)), counts).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64))],
                names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _full_sets(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """The full shingle sets of the ``wanted`` classes, as packed hashes."""
    schema = T.StructType([T.StructField("class_id", docs.schema["doc_id"].dataType), T.StructField("shingles", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in chunks(batches, "text"):
            values, counts = shingle_sets(data, offsets, k)
            ends = np.cumsum(counts).tolist()
            packed = [values[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(packed, pa.binary())], names=schema.names)

    return docs.select(F.col("doc_id").alias("class_id"), "text").join(wanted, "class_id", "left_semi") \
        .mapInArrow(run, schema)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach ``percent`` Jaccard similarity."""
    schema = pairs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column(2), batch.column(3)
            keep = []
            for i in range(batch.num_rows):
                x, y = np.frombuffer(a[i].as_buffer(), np.uint64), np.frombuffer(b[i].as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    a = sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("set_of_a"))
    b = sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("set_of_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "set_of_a", "set_of_b").mapInArrow(run, schema)


def _shingle_rows(sets: DataFrame) -> DataFrame:
    """One row per class and shingle."""
    schema = T.StructType([sets.schema["class_id"], T.StructField("shingle", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                shingles = np.frombuffer(batch.column(1)[i].as_buffer(), np.int64)
                owner = pa.repeat(batch.column(0)[i], len(shingles))
                yield pa.RecordBatch.from_arrays([owner, pa.array(shingles)], names=schema.names)

    return sets.select("class_id", "shingles").mapInArrow(run, schema)


def _shared_sizes(sets: DataFrame) -> DataFrame:
    """Per class: set size, and how many of its shingles another set has too.

    If rows with different texts share the ``doc_id`` of a class, each size
    has a row, and the number is an upper bound.
    """
    lone = (_shingle_rows(sets).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("class_id").alias("class_id"))
            .filter("n = 1").groupBy("class_id").agg(F.count(F.lit(1)).alias("lone")))
    sizes = (sets.select("class_id", (F.octet_length("shingles") / 8).cast("long").alias("size"))
             .groupBy("class_id").agg(F.sum("size").alias("held"), F.collect_set("size").alias("sizes")))
    return (sizes.join(lone, "class_id", "left").select("class_id", "held", "lone", F.explode("sizes").alias("size"))
            .select("class_id", "size", F.least("size", F.col("held") - F.coalesce("lone", F.lit(0))).alias("common")))


def _possible_pairs(open_classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that could be similar enough.

    ``open_classes`` has ``class_id``, ``size`` and ``component``.  Two similar
    sets, each sorted from its rarest shingle to its most frequent, share one
    near the start, and enough can follow it in both.  Edited copies of one
    text start with their own edits, so they meet only if they share some.
    Rows that share a ``class_id`` are sorted as one set, each shingle once;
    the start then grows by what the set holds beyond ``size``.
    """
    rows = _shingle_rows(sets.join(open_classes.select("class_id"), "class_id", "left_semi"))
    frequency = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    sorted_sets = rows.join(frequency, "shingle").groupBy("class_id").agg(F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("sorted"))
    held = F.size("sorted")
    start = F.slice("sorted", F.lit(1), (held - F.col("size") + F.floor(F.col("size") * (100 - percent) / 100) + 1).cast("int"))
    heads = (sorted_sets.join(open_classes, "class_id").select("class_id", "size", "component", held.alias("held"), F.posexplode(start).alias("at", "item"))
             .filter("item.n > 1").select("class_id", "component", "size", (F.col("held") - F.col("at")).alias("left"), F.col("item.shingle").alias("shingle")))
    a, b = heads.alias("a"), heads.alias("b")
    fits = F.least("a.left", "b.left") * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class_id") < F.col("b.class_id"))
                   & (F.col("a.component") != F.col("b.component")) & fits)
            .select(F.col("a.class_id").alias("a"), F.col("b.class_id").alias("b")).distinct())


def _ordered(x, y) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def near_duplicate_groups(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle similarity of ``percent`` or more.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (whether this is that document).
    A document without words is a group of its own.  Rows that share a
    ``doc_id`` count as one document; rows without one have no
    ``component_id`` and are kept.
    """
    sketches = stored(sketch_documents(docs, k), "near-duplicate-sketches")
    classes = stored(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("class_id"), F.min_by("bands", "doc_id").alias("bands")), "near-duplicate-classes")
    buckets = classes.select("class_id", F.explode("bands").alias("bucket")).distinct()
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    met = stored(buckets.join(crowded, "bucket"), "near-duplicate-buckets")
    sets = stored(_full_sets(docs, met.select("class_id").distinct(), k), "near-duplicate-sets")
    sizes = _shared_sizes(sets).filter(100 * F.col("common") >= percent * F.col("size"))
    members = stored(met.join(sizes, "class_id"), "near-duplicate-members")

    centres = members.groupBy("bucket").agg(
        F.max_by("class_id", F.struct(F.col("common") / F.col("size"), "class_id")).alias("centre"))
    tested = stored(members.join(centres, "bucket").filter("class_id <> centre").groupBy("class_id", "centre").count()
                    .groupBy("class_id").agg(F.max_by("centre", F.struct("count", "centre")).alias("centre"))
                    .select(*_ordered("class_id", "centre")).distinct(), "near-duplicate-pairs")
    links = stored(_similar(tested, sets, percent), "near-duplicate-links")
    groups = connected_components(links, "a", "b")

    placed = members.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left") \
        .withColumn("component", F.coalesce("component", "class_id"))
    divided = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .filter("least <> most").select("bucket")
    still_open = stored(placed.join(divided, "bucket").select("class_id", "size", "component").distinct(), "near-duplicate-open")
    rest = _possible_pairs(still_open, sets, percent).join(tested, ["a", "b"], "left_anti")
    more = stored(_similar(rest, sets, percent), "near-duplicate-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more), "a", "b")
    of_class = classes.select("set_a", "set_b", "class_id") \
        .join(groups.select(F.col("node").alias("class_id"), "component"), "class_id", "left")
    ids = sketches.select("doc_id", "n_shingles", *[F.when(F.col("n_shingles") > 0, F.col(c)).alias(c) for c in ("set_a", "set_b")])
    component = F.coalesce("component", "class_id", "doc_id")
    return (ids.join(of_class, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its near-duplicate group, on four-word shingles."""
    return near_duplicate_groups(read_table(spark, base, "documents"), k=4)
