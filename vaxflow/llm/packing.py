"""Packing tokenised documents into sequences of a fixed length.

Documents are tokenised where they lie; only piece lengths and digests travel.
Pieces are then dealt at random into groups of bounded size and every group
packs its own, longest piece first, each into the open sequence it fits most
tightly.  A segment tree over remaining capacities finds that sequence in
logarithmic time.  A group of many thousand pieces wastes next to nothing, so
splitting the work costs at most a few sequences per group.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from vaxflow.llm.tables import read_table, stored
from vaxflow.llm.wordhash import chunks

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = b"\0\0\0\0"
#: Pieces one task packs, about.
GROUP_PIECES = 200_000

# How byte-level BPE splits a text into words before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def byte_level_ranks(model: dict) -> dict[bytes, int] | None:
    """The byte strings of a byte-level BPE vocabulary with their ids.

    None unless ids follow the order of merges, so that ids alone say which
    merge comes first.
    """
    vocabulary, merges = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    if any(vocabulary["".join(m)] != 256 + i for i, m in enumerate(merges)):
        return None
    # Printable bytes stand for themselves, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(value.__getitem__, token)): i for token, i in vocabulary.items() if i < 256 + len(merges)}


class TextEncoder:
    """Encodes texts as a tokenizer file says; ids are little-endian 32-bit integers.

    Byte-level BPE files, by far the most common, take a faster way to the same ids.
    """

    _known: dict[int, TextEncoder] = {}

    def __init__(self, definition: str):
        self.tokenizer, parts = Tokenizer.from_str(definition), json.loads(definition)
        splitter = parts.get("pre_tokenizer") or {}
        plain = parts["model"]["type"] == "BPE" and not parts.get("normalizer") and _BYTE_LEVEL.items() <= splitter.items()
        ranks = byte_level_ranks(parts["model"]) if plain else None
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        self.fast = ranks and tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)

    @classmethod
    def of(cls, definition: str) -> TextEncoder:
        """This worker process's encoder."""
        key = hash(definition)
        if key not in cls._known:
            cls._known[key] = cls(definition)
        return cls._known[key]

    def encode(self, text: str) -> bytes:
        if self.fast:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
            except ValueError:
                pass  # A run of very many spaces exceeds the faster way's limits.
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def token_pieces(docs: DataFrame, definition: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise each document and cut those over ``longest`` tokens.

    Pieces of a cut document are full, but for the first.  A NULL or empty
    text is one piece holding only the end-of-document token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([docs.schema["doc_id"], T.StructField("piece", T.IntegerType()), *[
        T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32")]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of(shared.value)
        for rows, data, offsets in chunks(batches, "text"):
            text, edges = data.tobytes(), offsets.tolist()
            out = []
            for row, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                ids = encoder.encode(text[a:b].decode("utf-8", "replace")) + END_OF_DOCUMENT
                total, start = len(ids) // 4, 0
                for piece in range(-(-total // longest)):
                    length = (total - start) % longest or longest
                    out.append((row, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start += length
            columns = list(zip(*out)) or [()] * 5
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int32()),
                                              *[pa.array(c, pa.int64()) for c in columns[2:]]], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


class CapacityTree:
    """Open sequences by remaining capacity; finds the tightest that fits."""

    def __init__(self, top: int):
        self.leaves = 1 << top.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.at = [[] for _ in range(top + 1)]

    def put(self, capacity: int, sequence: int) -> None:
        self.at[capacity].append(sequence)
        node = capacity + self.leaves
        while node and not self.open[node]:
            self.open[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the (capacity, sequence) closest above ``need``."""
        node, is_open = need + self.leaves, self.open
        while not is_open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if is_open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.at[capacity].pop()
        if not self.at[capacity]:
            is_open[node] = 0
            node >>= 1
            while node and not (is_open[2 * node] or is_open[2 * node + 1]):
                is_open[node] = 0
                node >>= 1
        return capacity, sequence


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there, longest piece first."""
    tree, used = CapacityTree(size), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        found = tree.take(length)
        if found is None:
            found, used = (size, used), used + 1
        capacity, sequence[i] = found
        offset[i] = size - capacity
        if capacity > length:
            tree.put(capacity - length, found[1])
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens."""
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def run(key: tuple, table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), size)
        table = table.drop_columns("_group")
        return table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    return (pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
            .groupBy("_group").applyInArrow(run, schema))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise and pack all documents; one row per piece with its place.

    ``tokenizer`` is the path of a byte-level BPE file.  Every row is packed,
    also repeated ones and rows without a ``doc_id``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    return pack_pieces(stored(token_pieces(docs, definition, size), "token-pieces"), size)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
