"""The trie of shared conversation beginnings, built in sorted shards.

Conversations are sorted by their turns and cut into ranges.  All conversations with the same
beginning stand together, so a node of the trie lies in one shard unless it is on the splitter
path between two shards.  These splitter paths form a skeleton, which every task gets.  A shard
finishes all other nodes by itself and gives its share of the skeleton's counts, which are then
added up.  Every count is made to add up: a node counts as a child where it begins, and as a leaf
where it ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.shipping import map_arrow
from lendwise.workspace import fresh_path, materialize

ROOT = 0
ROWS_AT_ONCE = 10_000
COUNTS = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: ``node`` and ``parent_node`` number skeleton nodes.  ``ends`` is a finished node's hash, or the
#: ids that a shard has of a skeleton node.
PARTS = f"{COUNTS}, parent_conv_id long, node long, parent_node long, shard long, ends string"
NODES = f"{COUNTS}, node long, parent_node long, ends string"


class _Node:
    """What is known so far of a node whose members are being read."""

    __slots__ = ("children", "continued", "conv_id", "depth", "ending", "ends", "leaves", "members", "number", "saved", "size", "starts", "waiting")

    def __init__(self, depth: int, size: int, number: int | None, starts: bool, ending: bool):
        self.depth, self.size, self.number, self.starts, self.ending = depth, size, number, starts, ending
        self.conv_id: int | None = None
        self.continued = False
        self.members = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []
        self.waiting: list[dict] = []


def common_length(a: list[bytes], b: list[bytes]) -> int:
    """How many turns two conversations share from the start."""
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if len(batch):
            first = batch.column("path")[0].as_py() if first is None else first
            last = batch.column("path")[len(batch) - 1].as_py()
    if first is not None:
        path = pa.list_(pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()]), pa.array([first], path), pa.array([last], path)],
                                         ["shard", "first", "last"])


def skeleton_of(borders: list) -> tuple[dict, dict]:
    """The splitter paths as a trie, {(parent node, turn): node}, and for each shard how many turns
    its first conversation shares with the shard before, and its last with the shard after."""
    trie: dict[tuple[int, bytes], int] = {}
    shared = {border.shard: [-1, -1] for border in borders}
    for before, after in zip(borders, borders[1:]):
        depth = common_length(before.last, after.first)
        shared[before.shard][1] = shared[after.shard][0] = depth
        node = ROOT
        for turn in after.first[:depth]:
            node = trie.setdefault((node, turn), len(trie) + 1)
    return trie, shared


class _Shard:
    """Reads sorted conversations and closes each node after its last member."""

    def __init__(self, trie: dict, shared: tuple[int, int], last: list[bytes]):
        self.trie, (self.before, self.after), self.last = trie, shared, last
        self.open: list[_Node] = []
        self.path: list[bytes] = []
        self.rows: list[dict] = []
        self.shard = TaskContext.get().partitionId()

    def add(self, conv_id: int, path: list[bytes], sizes: list[int]) -> None:
        opening = not self.open
        if opening:
            self.open.append(_Node(0, 0, ROOT, self.before < 0, self.after < 0))
        depth = common_length(self.path, path)
        self.close(depth)
        to_last = common_length(path, self.last)
        for d in range(depth, len(path)):
            above = self.open[-1].number
            number = None if above is None else self.trie.get((above, path[d]))
            self.open.append(_Node(d + 1, sizes[d], number, not opening or d >= self.before, d >= min(to_last, self.after)))
        self.path = path
        node = self.open[-1]
        node.ends.append(str(conv_id))
        node.members += 1
        node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)

    def close(self, depth: int) -> None:
        """Finish all open nodes deeper than ``depth``."""
        while len(self.open) > depth + 1:
            node, above = self.open.pop(), self.open[-1]
            self._finish(node, above)
            above.conv_id = node.conv_id if above.conv_id is None else min(above.conv_id, node.conv_id)
            above.members += node.members
            above.children += node.starts
            above.leaves += node.leaves
            above.saved += node.saved
            above.continued = True

    def _finish(self, node: _Node, above: _Node | None) -> None:
        node.saved += (node.members - node.starts) * node.size
        node.leaves += node.ending and not node.continued
        for child in node.waiting:
            child["parent_conv_id"] = node.conv_id
        self.rows += node.waiting
        ends = ",".join(node.ends)
        row = {"conv_id": node.conv_id, "depth": node.depth, "n_convs": node.members, "n_children": node.children,
               "n_leaves": node.leaves, "saved_tokens": node.saved, "parent_conv_id": None, "node": node.number,
               "parent_node": above.number if above else None, "shard": self.shard,
               "ends": ends if node.number is not None else hashlib.sha256(ends.encode()).hexdigest() if ends else None}
        (self.rows if above is None or above.number is not None else above.waiting).append(row)

    def finish(self) -> None:
        self.close(0)
        self._finish(self.open.pop(), None)


def _in_batches(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), ROWS_AT_ONCE):
        yield pa.RecordBatch.from_pylist(rows[start:start + ROWS_AT_ONCE], schema)


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in schema.split(", "))])


def _nodes_of_shard(batches: Iterator[pa.RecordBatch], skeleton: Broadcast) -> Iterator[pa.RecordBatch]:
    trie, shared, last = skeleton.value
    number = TaskContext.get().partitionId()
    if number not in shared:
        return
    shard = _Shard(trie, shared[number], last[number])
    for batch in batches:
        for row in batch.to_pylist():
            shard.add(row["conv_id"], row["path"], row["sizes"])
        if len(shard.rows) >= ROWS_AT_ONCE:
            yield from _in_batches(shard.rows, _arrow(PARTS))
            shard.rows = []
    shard.finish()
    yield from _in_batches(shard.rows, _arrow(PARTS))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Skeleton nodes from their shares, which come sorted by node and shard."""
    rows, ends = [], None
    for batch in batches:
        for part in batch.to_pylist():
            if rows and rows[-1]["node"] == part["node"]:
                node = rows[-1]
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for count in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[count] += part[count]
                ends.update(b"," * bool(node["ends"] and part["ends"]) + part["ends"].encode())
                node["ends"] = node["ends"] or bool(part["ends"])
            else:
                if rows:
                    rows[-1]["ends"] = ends.hexdigest()
                ends = hashlib.sha256(part["ends"].encode())
                rows.append({name: part[name] for name in _arrow(NODES).names} | {"ends": bool(part["ends"])})
    if rows:
        rows[-1]["ends"] = ends.hexdigest()
    yield from _in_batches(rows, _arrow(NODES))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                       turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each conversation: ``conv_id``, its turns as hashes (``path``) and their bytes of text (``sizes``)."""
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    mark = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    each = turns.select(F.col(conv_col).cast("long").alias("conv_id"),
                        F.struct(F.col(turn_col).alias("turn"), mark.alias("mark"), F.octet_length(text).alias("size")).alias("turn"))
    if conversations is not None:
        each = each.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    return (each.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.col("turns.mark").alias("path"), F.col("turns.size").alias("sizes")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one (depth 0) on.

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the
    beginning one turn shorter (NULL at depth 0); ``n_convs`` counts the conversations, ``n_children``
    the beginnings one turn longer, ``n_leaves`` those below (or itself) that nothing continues.
    ``saved_tokens`` are the bytes of text that need not be processed again if each beginning below
    (or itself) is processed once.  ``ends_sha256`` is the SHA-256 of the ids of all conversations
    that end here, in ascending order and joined by commas.

    Turns go by number, NULL first; equal numbers in a fixed order that depends on their role and
    text.  A NULL role or text is the same as an empty one, repeated rows are turns of their own,
    and rows without a conversation id are left out.  ``conversations`` may name conversations that
    have no turns.  Other columns are ignored.  Without conversations there are no rows.  The
    hashes of one conversation's turns (16 bytes each) must fit into one row.
    """
    paths = conversation_paths(turns, conversations, conv_col, turn_col, role_col, text_col)
    shards = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    borders = map_arrow(shards.select("path"), _borders, "shard long, first array<binary>, last array<binary>").orderBy("shard").collect()
    trie, shared = skeleton_of(borders)
    spark = turns.sparkSession
    skeleton = spark.sparkContext.broadcast((trie, shared, {b.shard: b.last[:max(shared[b.shard][1], 0)] for b in borders}))
    path = fresh_path(spark, "prefix_trie")
    map_arrow(shards, lambda batches: _nodes_of_shard(batches, skeleton), PARTS).write.parquet(path)
    parts = spark.read.schema(PARTS).parquet(path)
    shares = parts.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "shard")
    spanning = materialize(map_arrow(shares, _combined, NODES))
    above = F.broadcast(spanning.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("above")))
    nodes = parts.where("node IS NULL").drop("shard").unionByName(spanning, allowMissingColumns=True)
    return nodes.join(above, "parent_node", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
