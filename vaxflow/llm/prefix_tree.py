"""The tree of shared conversation beginnings, with figures for every node.

A node stands for a sequence of first turns; every conversation that starts
with it is a member.  Training on the tree instead of on single conversations
reads each shared beginning once, and the figures tell what that saves.

Turns become 128-bit ids, so only ids and text lengths travel.  Conversations
are sorted by their ids and cut into shards.  Neighbours in that order share
the longest beginnings, so one pass over a shard's padded id matrix yields all
its nodes.  Only nodes on a shard's first and last conversation can go on in
the next shard; their figures are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaxflow.llm.tables import stored
from vaxflow.operators.joins import small_side

#: Turns and conversations one task takes, about.
SHARD_TURNS = 1_000_000
# Columns of the id matrix at a time, so one long conversation adds no empty
# columns to all others.
WIDTH = 8
# Sorts before every id, so a conversation comes before its continuations.
PAD = np.iinfo(np.int64).min
NO_ENDS = hashlib.sha256(b"").hexdigest()
# Conversation numbers written into one piece of text.
ENDS_PIECE = 256

FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODES = ("shard int, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
          "n_leaves long, saved_tokens long, ends_sha256 string, ends array<string>, on_first boolean, on_last boolean, stops boolean, chars long")


class Shard:
    """Conversations as flat arrays: conversation ``i`` has ``depth[i]`` turns
    from ``first[i]`` on, with two id words and a text length each."""

    def __init__(self, conv_id: np.ndarray, depth: np.ndarray, ids: np.ndarray, chars: np.ndarray):
        self.ids, self.chars = ids.reshape(-1, 2), chars
        self.conv_id, self.depth, self.first = conv_id, depth, np.cumsum(depth) - depth
        order = self._order()
        self.conv_id, self.depth, self.first = conv_id[order], depth[order], self.first[order]
        self.shared = self._shared()

    def _matrix(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Ids of the turns from ``start`` on, ``WIDTH`` per row, padded."""
        turn = start + np.arange(WIDTH)
        inside = turn < self.depth[rows][:, None]
        matrix = self.ids[np.where(inside, self.first[rows][:, None] + turn, 0)]
        matrix[~inside] = PAD
        return matrix

    def _order(self) -> np.ndarray:
        """Rows sorted by their turns, then by conversation number."""
        order = np.argsort(self.conv_id, kind="stable")
        for start in range((int(self.depth.max()) - 1) // WIDTH * WIDTH, -1, -WIDTH):
            reaches = self.depth[order] > start
            rows = order[reaches]
            columns = self._matrix(rows, start).reshape(len(rows), -1).T
            order = np.concatenate([order[~reaches], rows[np.lexsort(columns[::-1])]])
        return order

    def _shared(self) -> np.ndarray:
        """How many first turns each row shares with the row before; -1 for the first row."""
        shared = np.zeros(len(self.depth), dtype=np.int64)
        least = np.minimum(self.depth[1:], self.depth[:-1])
        rows, start = np.flatnonzero(least > 0) + 1, 0
        while len(rows):
            changed = (self._matrix(rows, start) != self._matrix(rows - 1, start)).any(axis=2)
            changed = np.logical_or.accumulate(changed, axis=1)
            shared[rows] += WIDTH - changed.sum(axis=1)
            start += WIDTH
            rows = rows[~changed[:, -1] & (least[rows - 1] > start)]
        shared[1:] = np.minimum(shared[1:], least)
        shared[0] = -1
        return shared

    def _keys(self, row: int) -> list[bytes]:
        """A key for each node on a row: equal for equal first turns."""
        keys = [b"root"]
        for turn in range(self.first[row], self.first[row] + self.depth[row]):
            keys.append(hashlib.blake2b(keys[-1] + self.ids[turn].tobytes(), digest_size=16).digest())
        return keys

    def nodes(self) -> Iterator[dict[str, list]]:
        """All nodes, deepest first, one set of columns per depth.

        A node on the first or last row gets a key, its members' numbers that
        end there as text, and what joining it to the next shard takes.
        """
        last = len(self.depth) - 1
        first_keys, last_keys = self._keys(0), self._keys(last)
        # A conversation is a leaf if the next one neither repeats nor continues it.
        leaf = (np.append(self.shared[1:], -1) < self.depth).astype(np.int64)
        saved = np.zeros(len(self.depth), dtype=np.int64)
        deepest_first = np.argsort(-self.depth, kind="stable")
        reach = len(self.depth) - np.searchsorted(np.sort(self.depth), np.arange(self.depth.max() + 1))
        below = None
        for depth in range(int(self.depth.max()), -1, -1):
            rows = np.sort(deepest_first[:reach[depth]])
            new = self.shared[rows] < depth
            if depth:
                saved[rows] += np.where(new, 0, self.chars[self.first[rows] + depth - 1])
            starts = np.flatnonzero(new)
            heads = rows[starts]
            conv_id = np.minimum.reduceat(self.conv_id[rows], starts)
            n_ends = np.add.reduceat((self.depth[rows] == depth).astype(np.int64), starts)
            on_first, on_last = heads == 0, np.zeros(len(heads), dtype=bool)
            on_last[-1] = rows[-1] == last
            edge = on_first | on_last
            keys = [first_keys[depth] if a else last_keys[depth] if b else None for a, b in zip(on_first.tolist(), on_last.tolist())]
            if below is not None:
                yield self._with_parents(below, heads, conv_id, keys)
            ends = [[",".join(map(str, self.conv_id[rows[a + i:min(a + i + ENDS_PIECE, a + n)]].tolist())) for i in range(0, n, ENDS_PIECE)]
                    for a, n in zip(starts.tolist(), n_ends.tolist())]
            below = heads, {
                "key": keys, "depth": [depth] * len(heads), "conv_id": conv_id, "n_convs": np.diff(np.append(starts, len(rows))),
                "n_children": np.add.reduceat(((self.depth[rows] > depth) & (self.shared[rows] <= depth)).astype(np.int64), starts),
                "n_leaves": np.add.reduceat(leaf[rows], starts), "saved_tokens": np.add.reduceat(saved[rows], starts),
                "ends_sha256": [None if e else hashlib.sha256(",".join(p).encode()).hexdigest() for e, p in zip(edge.tolist(), ends)],
                "ends": [p if e else None for e, p in zip(edge.tolist(), ends)],
                "on_first": on_first, "on_last": on_last, "stops": on_last & (self.depth[last] == depth),
                "chars": self.chars[self.first[heads] + depth - 1] if depth else np.zeros(len(heads), dtype=np.int64)}
        yield self._with_parents(below, np.array([0]), np.array([0]), [None]) | {"parent_conv_id": [None]}

    @staticmethod
    def _with_parents(nodes: tuple, heads: np.ndarray, conv_id: np.ndarray, keys: list) -> dict:
        parent = np.searchsorted(heads, nodes[0], side="right") - 1
        return nodes[1] | {"parent_conv_id": conv_id[parent], "parent_key": [keys[p] for p in parent.tolist()]}


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one task's conversations (``conv_id``, ``ids``, ``chars``)."""
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    conv_id, ids, chars = (c.combine_chunks() for c in table.columns)
    shard = Shard(conv_id.to_numpy(zero_copy_only=False), np.diff(chars.offsets.to_numpy()).astype(np.int64),
                  ids.flatten().to_numpy(zero_copy_only=False), chars.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
    number = TaskContext.get().partitionId()
    kinds = {"shard": pa.int32(), "key": pa.binary(), "parent_key": pa.binary(), "ends_sha256": pa.string(), "ends": pa.list_(pa.string()),
             "on_first": pa.bool_(), "on_last": pa.bool_(), "stops": pa.bool_()}
    names = [column.split()[0] for column in _NODES.split(", ")]
    for nodes in shard.nodes():
        nodes["shard"] = [number] * len(nodes["depth"])
        yield pa.RecordBatch.from_arrays([pa.array(nodes[n], kinds.get(n, pa.int64())) for n in names], names=names)


def _ends_digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per key over its comma-joined pieces, which come in order."""
    key, digest, done = None, None, []
    for batch in batches:
        for next_key, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if next_key == key:
                digest.update(b",")
            else:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = next_key, hashlib.sha256()
            digest.update(piece.encode())
    if digest is not None:
        done.append((key, digest.hexdigest()))
    for at in range(0, len(done), 10_000):
        columns = list(zip(*done[at:at + 10_000]))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1])], names=["key", "ends_sha256"])


def _joints(edges: DataFrame) -> DataFrame:
    """Corrections for nodes that two neighbouring shards share.

    Each shard took its first conversation for new and its last for a leaf.
    """
    numbers = edges.select("shard").distinct()
    following = numbers.select("shard", F.lead("shard").over(Window.orderBy("shard")).alias("_next"))
    left = edges.filter("on_last").join(F.broadcast(following), "shard").select("_next", "key", "depth", "stops", "chars")
    right = edges.filter("on_first").select(F.col("shard").alias("_next"), "key")
    deepest_first = Window.partitionBy("_next").orderBy(F.desc("depth"))
    return left.join(right, ["_next", "key"]).select(
        "key", "depth", F.lit(None).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("n_convs"),
        F.when(F.row_number().over(deepest_first) == 1, 0).otherwise(-1).cast("long").alias("n_children"),
        F.when(F.max("stops").over(Window.partitionBy("_next")), -1).otherwise(0).cast("long").alias("n_leaves"),
        F.sum("chars").over(deepest_first.rowsBetween(Window.unboundedPreceding, 0)).alias("saved_tokens"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the tree that the conversations' beginnings form.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, NULL first, and a NULL role or text counts as empty.
    ``conversations`` may name further ``conv_id``s, which have no turns.  Rows
    without a ``conv_id`` belong to no conversation and are left out.

    Per node: ``conv_id``, its smallest member; ``depth``, its turns;
    ``parent_conv_id``, the parent's ``conv_id`` (NULL for the root);
    ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless nodes
    from it down; ``saved_tokens``, summed over the nodes from it down, the
    characters of a node's last text times the members beyond the first; and
    ``ends_sha256``, over the numbers of the members that end here, ascending,
    joined by commas.  No conversations give no nodes.

    A conversation is one row of 20 bytes a turn here; its texts stay behind.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct(
        "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), text, role).alias("b"), F.length(text).alias("chars")).alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    sequences = stored(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns")).select(
        "conv_id", F.flatten(F.transform("_turns", lambda t: F.array(t.a, t.b))).alias("ids"), F.transform("_turns", lambda t: t.chars).alias("chars")),
        "conversation-turns")
    size = sequences.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    shards = max(-(-size // shard_turns), sequences.sparkSession.sparkContext.defaultParallelism)
    nodes = stored(sequences.repartitionByRange(shards, "ids", "conv_id").mapInArrow(_shard_nodes, _NODES), "prefix-nodes")

    edges = nodes.filter("key IS NOT NULL")
    pieces = edges.select("key", "shard", F.posexplode("ends").alias("_piece", "ends")).repartition("key").sortWithinPartitions("key", "shard", "_piece")
    ends = pieces.select("key", "ends").mapInArrow(_ends_digest, "key binary, ends_sha256 string")
    whole = (edges.select("key", "depth", "conv_id", *FIGURES).unionByName(_joints(edges)).groupBy("key", "depth")
             .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in FIGURES]).join(ends, "key", "left"))
    whole = stored(whole, "prefix-edge-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    parents = small_side(whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    links = edges.filter("parent_key IS NOT NULL").select("key", "parent_key").distinct().join(parents, "parent_key")
    joined = (whole.join(links.select("key", F.col("_parent").alias("parent_conv_id")), "key", "left")
              .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))
    inner = nodes.filter("key IS NULL").join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    return inner.select(*columns).unionByName(joined.select(*columns))
