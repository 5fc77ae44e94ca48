"""The tree of shared conversation beginnings, built from adaptive radix trees.

Every turn gets an id of fixed width, and a conversation's key is the row of its turn ids. Conversations
that begin alike have keys that begin alike, so the sorted keys are the tree from left to right. They
are cut into blocks, and each block is put into an adaptive radix tree: nodes change their layout as
they fill, and runs of bytes without a branch are kept in one node. Only depths where a turn ends are
nodes of the result.

Blocks share the nodes on their edges. A block counts a shared node as new only if the block before
does not have it, so the parts of a shared node add up to the whole. However many conversations begin
with one turn or are equal, they spread over many blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.common import join_members, stored, whole
from chorus.session import ship_package

#: Bytes of a turn id: twelve of a digest, then the size of the text as a big-endian number.
WIDTH = 16
BLOCK_KEYS, BLOCK_BYTES = 8192, 1 << 22


class _Listed:
    """Up to 4 or 16 children, found by a search through their first bytes."""

    def __init__(self, room: int = 4):
        self.room, self.bytes, self.nodes = room, bytearray(), []

    def find(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> _Listed | _Indexed:
        at = self.bytes.find(byte)
        if at >= 0:
            self.nodes[at] = node
            return self
        if len(self.nodes) == self.room:
            wider = _Listed(16) if self.room == 4 else _Indexed()
            for other, child in zip(self.bytes, self.nodes):
                wider.put(other, child)
            return wider.put(byte, node)
        self.bytes.append(byte)
        self.nodes.append(node)
        return self


class _Indexed:
    """Up to 48 children, found through a table with a place for each byte."""

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def find(self, byte: int) -> Node | None:
        return self.nodes[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, node: Node) -> _Indexed | _Direct:
        if self.places[byte]:
            self.nodes[self.places[byte] - 1] = node
        elif len(self.nodes) == 48:
            return _Direct(self).put(byte, node)
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)
        return self


class _Direct:
    """A place for a child under every byte."""

    def __init__(self, smaller: _Indexed):
        self.by_byte = [smaller.find(byte) for byte in range(256)]

    @property
    def nodes(self) -> list[Node]:
        return [node for node in self.by_byte if node]

    def find(self, byte: int) -> Node | None:
        return self.by_byte[byte]

    def put(self, byte: int, node: Node) -> _Direct:
        self.by_byte[byte] = node
        return self


class Node:
    """A place where keys part or end, with the bytes that lead to it from the node above."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: int | None = None):
        self.path, self.value, self.children = path, value, _Listed()


class RadixTree:
    """An adaptive radix tree over byte strings, any of which may begin another."""

    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: int) -> None:
        node, at = self.root, 0
        while at < len(key):
            child = node.children.find(key[at])
            if child is None:
                child = Node(key[at:], value)
                node.children = node.children.put(key[at], child)
                return
            same = _shared(child.path, key[at:at + len(child.path)])
            if same < len(child.path):
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.children = upper.children.put(child.path[0], child)
                node.children = node.children.put(key[at], upper)
                child = upper
            node, at = child, at + same
        node.value = value

    def walk(self) -> Iterator[tuple[Node, int, int]]:
        """Each node with its number and that of the node above (-1 for the root), upper ones first."""
        waiting, number = [(self.root, -1)], 0
        while waiting:
            node, above = waiting.pop()
            yield node, number, above
            waiting += [(child, number) for child in node.children.nodes]
            number += 1


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


def turn_id(role: str | Column = "role", text: str | Column = "text") -> Column:
    """The id of a turn in hex digits; null roles and texts are read as empty."""
    role, text = whole(role), whole(text)
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * WIDTH - 8), F.lpad(F.lower(F.hex(F.octet_length(text))), 8, "0"))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, key``: the turn ids of every conversation, in the order of ``turn``, null first, then of the ids."""
    rows = turns.select("conv_id", F.struct("turn", turn_id().alias("id")).alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ids = F.transform(F.sort_array(F.collect_list("_turn")), lambda turn: turn["id"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ids, "")).alias("key"))


_MEMBERS = pa.schema([("key", pa.binary()), ("first", pa.int64()), ("size", pa.int64()), ("ids", pa.binary())])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key and id, with those of one key and batch joined into a list of ids."""
    for batch in batches:
        rows, last = [], None
        for key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != last:
                rows.append((key, conv_id, []))
                last = key
            rows[-1][2].append(str(conv_id))
        columns = zip(*((key, first, len(ids), ",".join(ids).encode()) for key, first, ids in rows)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MEMBERS)], schema=_MEMBERS)


_BLOCK = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("first_key", pa.binary()), ("last_key", pa.binary()),
                    ("keys", pa.list_(pa.binary())), ("firsts", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                    ("ends", pa.list_(pa.string()))])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted keys in blocks, each key once with its conversations counted and their ids digested."""
    part, number, keys, firsts, sizes, ends, held, digest = TaskContext.get().partitionId(), 0, [], [], [], [], 0, None

    def block() -> pa.RecordBatch:
        row = (part, number, keys[0], keys[-1], keys, firsts, sizes, [d.hexdigest() for d in ends])
        return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(row, _BLOCK)], schema=_BLOCK)

    for batch in batches:
        for key, first, size, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if keys and key == keys[-1]:
                sizes[-1] += size
                ends[-1].update(b"," + ids)
                continue
            if len(keys) == BLOCK_KEYS or held > BLOCK_BYTES:
                yield block()
                number, keys, firsts, sizes, ends, held = number + 1, [], [], [], [], 0
            for column, value in zip((keys, firsts, sizes, ends), (key, first, size, hashlib.sha256(ids))):
                column.append(value)
            held += len(key)
    if keys:
        yield block()


def _edge(key: bytes, neighbour: bytes | None) -> list[bytes]:
    """Names of the nodes on the way to ``key`` that a neighbouring block has as well."""
    if neighbour is None:
        return []
    digest, names = hashlib.sha256(), []
    for end in range(0, _shared(key, neighbour) // WIDTH * WIDTH + 1, WIDTH):
        digest.update(key[max(end - WIDTH, 0):end])
        names.append(digest.digest())
    return names


_NODE = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])
_NODE_TYPE = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
              "n_leaves long, saved_tokens long, ends_sha256 string")


def block_nodes(keys: list[bytes], firsts: list[int], sizes: list[int], ends: list[str], before: bytes | None = None,
                after: bytes | None = None) -> list[list]:
    """The turn-aligned nodes of a block of sorted keys, as rows of ``_NODE``.

    ``before`` and ``after`` are the keys next to the block. Nodes that they share have a name and hold
    the block's part of the sums.
    """
    tree = RadixTree()
    for number, key in enumerate(keys):
        tree.insert(key, number)
    left, right = _edge(keys[0], before), _edge(keys[-1], after)
    walked = list(tree.walk())
    depths = []
    for node, _, above in walked:
        depths.append((depths[above] if above >= 0 else 0) + len(node.path))
    # Of each tree node: conversations, smallest id, leaves, saved bytes, first and last key, topmost rows below it.
    sums = [[0, None, 0, 0, len(keys), -1, []] for _ in walked]
    rows: list[list] = []
    for node, at, above in reversed(walked):
        own, value = sums[at], node.value
        if value is not None:
            _add(own, [sizes[value], firsts[value], 0, 0, value, value, []])
        top = depths[above] if above >= 0 else -1
        for end in range(depths[at] // WIDTH * WIDTH, top, -WIDTH):
            convs, conv_id, leaves, saved, first, last, below = own
            depth = end // WIDTH
            seen = first == 0 and depth < len(left)
            goes_on = last == len(keys) - 1 and depth < len(right)
            name = left[depth] if seen else right[depth] if goes_on else None
            size = int.from_bytes(keys[first][end - 4:end], "big") if end else 0
            own[2] = leaves if below or goes_on else 1
            own[3] = saved + size * (convs - (not seen))
            for row in below:
                rows[row][1 if name else 4] = name or conv_id
            children = sum(not rows[row][-1] for row in below)
            closing = ends[value] if value is not None and end == depths[at] else None
            rows.append([name, None, conv_id, depth, None, convs, children, own[2], own[3], closing, seen])
            own[6] = [len(rows) - 1]
        if above >= 0:
            _add(sums[above], own)
    return [row[:-1] for row in rows]


def _add(to: list, part: list) -> None:
    to[0] += part[0]
    to[1] = part[1] if to[1] is None else min(to[1], part[1])
    to[2] += part[2]
    to[3] += part[3]
    to[4], to[5] = min(to[4], part[4]), max(to[5], part[5])
    to[6] += part[6]


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for columns in zip(*(c.to_pylist() for c in batch.columns)):
            rows = block_nodes(*columns)
            for start in range(0, len(rows), BLOCK_KEYS):
                part = zip(*rows[start:start + BLOCK_KEYS])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(part, _NODE)], schema=_NODE)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of beginnings that conversations share, one row for each distinct row of first turns.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may name further ``conv_id`` without turns. Returns
    ``conv_id``, the smallest among the conversations that begin this way; ``depth``, in turns; ``parent_conv_id``
    (of the root: null); ``n_convs``; ``n_children``; ``n_leaves``, nodes without children in its subtree, itself included;
    ``saved_tokens``, the bytes of text that need not be repeated in its subtree; and ``ends_sha256``, the digest of the
    ids of conversations that end here, ascending and comma-joined.

    Null roles and texts are empty. Repeated turns count as often as they occur; turns with one number are
    ordered by their ids. Rows without ``conv_id`` belong to no conversation. An empty table has no tree, not even a root.
    """
    ship_package(turns.sparkSession)
    keys = stored(conversation_keys(turns, conversations), "turn-keys")
    members = stored(keys.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
                     .mapInArrow(_members, "key binary, first long, size long, ids binary"), "turn-members")
    blocks = stored(members.repartitionByRange("key").sortWithinPartitions("key", "first").mapInArrow(
        _blocks, "part int, number int, first_key binary, last_key binary, keys array<binary>, firsts array<long>, "
                 "sizes array<long>, ends array<string>"), "turn-blocks")
    in_order = Window.orderBy("part", "number")  # one row for each block
    edges = blocks.select("part", "number", F.lag("last_key").over(in_order).alias("before"),
                          F.lead("first_key").over(in_order).alias("after"))
    rows = stored(blocks.join(edges, ["part", "number"]).select("keys", "firsts", "sizes", "ends", "before", "after")
                  .mapInArrow(_nodes, _NODE_TYPE), "turn-nodes")
    shared = rows.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max("ends_sha256").alias("ends_sha256"))
    shared = stored(shared, "turn-shared-nodes")
    nodes = rows.where("node is null").unionByName(shared).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("_rows"))
    below = join_members(nodes.where("parent is not null").drop("parent_conv_id"), parents.where("_rows > 0"), "parent", "_rows")
    return nodes.where("parent is null").unionByName(below.drop("_rows")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
