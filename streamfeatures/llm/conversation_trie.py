"""Prefix tree of conversations, built in range shards.

Each distinct turn gets a number, and a conversation becomes its sequence of
numbers. Sequences are sorted over the cluster; a run of neighbours forms one
shard, which is built as a ternary search tree (its sequences inserted from the
median outwards, which balances it) and summed up from the leaves without
recursion. Only the nodes on a shard's first and last sequence can occur in
other shards too. They stay open: their partial sums go to a next, far smaller
level of the same kind, until one shard holds all that are left.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint

# Sequences in one tree, and turns after which a tree is closed earlier.
RUN_SEQUENCES = 4096
RUN_TURNS = 400_000
ID_BLOCK = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()

PART = "struct<depth:int, convs:bigint, first:bigint, kids:bigint, leaves:bigint, saved:bigint, ends:string>"
SEQUENCE = f"path array<bigint>, sizes array<bigint>, parts array<{PART}>"
NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
NODE_COLUMNS = [column.split()[0] for column in NODE.split(", ")]

ARROW_PART = pa.struct(
    [("depth", pa.int32()), *((name, pa.int64()) for name in ("convs", "first", "kids", "leaves", "saved")), ("ends", pa.string())]
)
ARROW_SEQUENCE = [("path", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("parts", pa.list_(ARROW_PART))]
ARROW_NODE = [(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in NODE_COLUMNS]
ARROW_LEVEL = pa.schema([*ARROW_NODE, ("key", pa.binary()), ("parent_key", pa.binary()), *ARROW_SEQUENCE])


class TurnTree:
    """A ternary search tree over turn numbers, with the sums of its nodes.

    The turns that follow a node form a binary search tree (``low``, ``high``);
    ``below`` leads to the root of that tree. Node 0 stands for no turn yet, and
    0 in a link means that there is none.
    """

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.below = [0], [0], [0], [0]
        self.parent, self.depth, self.size = [0], [0], [0]
        self.keys = [b"\0" * 16]
        self.convs, self.first, self.kids, self.leaves, self.saved = [0], [None], [0], [0], [0]
        self.ends: list[str | None] = [None]

    def _add(self, parent: int, turn: int, size: int) -> int:
        for values, value in (
            (self.turn, turn), (self.low, 0), (self.high, 0), (self.below, 0),
            (self.parent, parent), (self.depth, self.depth[parent] + 1), (self.size, size),
            (self.convs, 0), (self.first, None), (self.kids, 0), (self.leaves, 0), (self.saved, 0), (self.ends, None),
        ):
            values.append(value)
        self.keys.append(hashlib.blake2b(self.keys[parent] + turn.to_bytes(8, "big"), digest_size=16).digest())
        return len(self.turn) - 1

    def follow(self, node: int, turn: int, size: int) -> int:
        """The node that ``turn`` leads to from ``node``, added if it is new."""
        links, at = self.below, node
        while links[at]:
            at = links[at]
            if turn == self.turn[at]:
                return at
            links = self.low if turn < self.turn[at] else self.high
        links[at] = self._add(node, turn, size)
        return links[at]

    def insert(self, sequence: dict) -> list[int]:
        """Add a sequence with its sums; returns its nodes from the root on."""
        nodes = [0]
        for turn, size in zip(sequence["path"], sequence["sizes"]):
            nodes.append(self.follow(nodes[-1], turn, size))
        for part in sequence["parts"]:
            self.add(nodes[part["depth"]], part["convs"], part["first"], part["kids"], part["leaves"], part["saved"])
            self.ends[nodes[part["depth"]]] = part["ends"] or self.ends[nodes[part["depth"]]]
        return nodes

    def add(self, node: int, convs: int, first: int | None, kids: int, leaves: int, saved: int) -> None:
        self.convs[node] += convs
        self.kids[node] += kids
        self.leaves[node] += leaves
        self.saved[node] += saved
        if first is not None and (self.first[node] is None or first < self.first[node]):
            self.first[node] = first

    def close(self, open_nodes: set[int]) -> None:
        """Complete the sums of all other nodes. Nodes follow their parents, so
        going backwards meets every node after all below it."""
        for node in range(len(self.turn) - 1, -1, -1):
            if node not in open_nodes:
                self.leaves[node] += not self.kids[node]
                self.saved[node] += (self.convs[node] - 1) * self.size[node]
                if node:
                    self.add(self.parent[node], self.convs[node], self.first[node], 1, self.leaves[node], self.saved[node])

    def part(self, node: int) -> dict:
        return {
            "depth": self.depth[node], "convs": self.convs[node], "first": self.first[node], "kids": self.kids[node],
            "leaves": self.leaves[node], "saved": self.saved[node], "ends": self.ends[node],
        }


def from_the_median(count: int) -> Iterator[int]:
    """0 to count - 1, the middle first, then the middles of both halves, and so on."""
    spans = deque([(0, count)])
    while spans:
        start, end = spans.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans.extend([(start, middle), (middle + 1, end)])


def summed_run(run: list[dict], last_level: bool, keyed: bool) -> Iterator[pa.RecordBatch]:
    """Complete nodes of a run of sorted sequences, and the sequences that stay open."""
    tree, paths = TurnTree(), {}
    for at in from_the_median(len(run)):
        nodes = tree.insert(run[at])
        if at in (0, len(run) - 1):
            paths[at] = nodes
    open_nodes = set() if last_level else {node for nodes in paths.values() for node in nodes}
    tree.close(open_nodes)
    closed = [node for node in range(len(tree.turn)) if node not in open_nodes]
    parents = [tree.parent[node] if node else None for node in closed]
    known = [parent is not None and parent not in open_nodes for parent in parents]
    columns = {
        "conv_id": [tree.first[node] for node in closed],
        "depth": [tree.depth[node] for node in closed],
        "parent_conv_id": [tree.first[parent] if sure else None for parent, sure in zip(parents, known)],
        "n_convs": [tree.convs[node] for node in closed],
        "n_children": [tree.kids[node] for node in closed],
        "n_leaves": [tree.leaves[node] for node in closed],
        "saved_tokens": [tree.saved[node] for node in closed],
        "ends_sha256": [tree.ends[node] or NO_ENDS for node in closed],
        "key": [tree.keys[node] if keyed else None for node in closed],
        "parent_key": [None if sure or parent is None else tree.keys[parent] for parent, sure in zip(parents, known)],
    }
    yield pa.RecordBatch.from_pydict(columns | {name: [None] * len(closed) for name, _ in ARROW_SEQUENCE}, ARROW_LEVEL)
    if open_nodes:
        told: set[int] = set()
        rows = []
        for at, nodes in sorted(paths.items()):
            parts = [tree.part(node) for node in nodes if node not in told]
            told.update(nodes)
            rows.append({"path": run[at]["path"], "sizes": run[at]["sizes"], "parts": parts})
        yield pa.RecordBatch.from_pylist(rows, ARROW_LEVEL)


def sum_level(sequences: DataFrame, last_level: bool, keyed: bool, run_sequences: int) -> DataFrame:
    """Sum up each run of a partition's sorted sequences."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, turns = [], 0
        for batch in batches:
            for sequence in batch.to_pylist():
                run.append(sequence)
                turns += len(sequence["path"])
                # At least four sequences, so that each level is smaller than the one before.
                full = len(run) >= run_sequences or (turns >= RUN_TURNS and len(run) >= 4)
                if full and not last_level:
                    yield from summed_run(run, last_level, keyed)
                    run, turns = [], 0
        if run:
            yield from summed_run(run, last_level, keyed)

    return sequences.mapInArrow(runs, f"{NODE}, key binary, parent_key binary, {SEQUENCE}")


class Copies:
    """Conversations with one sequence of turns, taken up block by block in the order of their ids."""

    def __init__(self, block: dict):
        self.path, self.sizes, self.first = block["path"], block["sizes"], block["first"]
        self.convs, self.digest = block["convs"], hashlib.sha256(block["ids"].encode())

    def add(self, block: dict) -> None:
        self.convs += block["convs"]
        self.digest.update(f",{block['ids']}".encode())

    def sequence(self) -> dict:
        part = {"depth": len(self.path), "convs": self.convs, "first": self.first, "kids": 0, "leaves": 0, "saved": 0}
        return {"path": self.path, "sizes": self.sizes, "parts": [part | {"ends": self.digest.hexdigest()}]}


def numbered_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turn numbers and the code points of their texts."""
    turn = F.posexplode_outer("turns").alias("place", "turn")
    rows = conversations.where("conv_id is not null").select(F.monotonically_increasing_id().alias("row"), "conv_id", "turns")
    role, text = F.coalesce("turn.role", F.lit("")), F.coalesce("turn.text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turns = reliable_checkpoint(
        rows.select("row", "conv_id", turn).select("row", "conv_id", "place", digest.alias("digest"), F.char_length(text).cast("long").alias("size"))
    )
    dictionary = reliable_checkpoint(turns.select("digest").distinct().select("digest", F.monotonically_increasing_id().alias("number")))
    step = F.when(F.col("place").isNotNull(), F.struct("place", "number", "size"))
    grouped = turns.join(dictionary, "digest").groupBy("row", "conv_id").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    return grouped.select("conv_id", F.col("steps.number").alias("path"), F.col("steps.size").alias("sizes"))


def distinct_sequences(numbered: DataFrame) -> DataFrame:
    """Each distinct sequence once, sorted within range partitions, with a digest of its conversations.

    Equal conversations are first listed by blocks of ids, so that a
    conversation with very many copies needs no long list; its blocks then pass
    one by one through a running digest.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    listed = numbered.groupBy("path", "sizes", block).agg(
        F.count("*").alias("convs"),
        F.min("conv_id").alias("first"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"),
    )
    listed = reliable_checkpoint(listed)

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current and row["path"] == current.path:
                    current.add(row)
                else:
                    done += [current.sequence()] if current else []
                    current = Copies(row)
            yield pa.RecordBatch.from_pylist(done, pa.schema(ARROW_SEQUENCE))
        if current:
            yield pa.RecordBatch.from_pylist([current.sequence()], pa.schema(ARROW_SEQUENCE))

    ranged = listed.repartitionByRange("path").sortWithinPartitions("path", "block")
    return ranged.mapInArrow(merged, SEQUENCE)


def prefix_nodes(conversations: DataFrame, run_sequences: int = RUN_SEQUENCES) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    ``conversations`` has a row for each conversation: conv_id and turns, an
    array of (role, text). Returns for the node of the first ``depth`` turns:

    - conv_id: the smallest id of its members, the conversations that begin so
    - parent_conv_id: that of the node one turn shorter (null at the root)
    - n_convs, n_children: its members, and the nodes one turn longer
    - n_leaves: the nodes at or below it without children
    - saved_tokens: code points that need no second reading if each node's last
      turn is read once for all members, summed over the nodes at or below it
    - ends_sha256: digest of the ids, ascending and joined by commas, of the
      members that end there

    A null role or text counts as empty, as do null turns. Rows without a
    conv_id are left out; rows that repeat one count as further conversations.
    Other columns are ignored. Without conversations there are no nodes.
    """
    level, whole, last = distinct_sequences(numbered_sequences(conversations)), [], False
    while True:
        summed = reliable_checkpoint(sum_level(level, last, bool(whole), run_sequences))
        whole.append(summed.where("depth is not null").select(*NODE_COLUMNS, "key", "parent_key"))
        if last:
            break
        still_open = summed.where("path is not null").select("path", "sizes", "parts")
        last = still_open.count() <= run_sequences
        ranged = still_open.repartition(1) if last else still_open.repartitionByRange("path")
        level = ranged.sortWithinPartitions("path")
    nodes = whole[0]
    for more in whole[1:]:
        nodes = nodes.union(more)
    parents = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
    waiting = nodes.where("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("found"))
    return nodes.where("parent_key is null").select(*NODE_COLUMNS).union(waiting.select(*NODE_COLUMNS))
