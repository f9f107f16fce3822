"""The tree of all beginnings that conversations share.

A conversation becomes a key: the fixed-width ids of its turns, one after another. An id is 128 bits of
the turn's content hash and the size of its text, both big-endian, so keys that begin alike stand next to
each other in byte order. Keys are dealt into ranges of bounded size, and every range builds an adaptive
radix tree of its own: nodes branch on single bytes, their layout grows with their children, and bytes
without a branch are kept in one node. Only byte depths at which a turn ends are reported.

Neighbouring ranges share the turns that the last key of one and the first key of the other begin with.
Those few nodes are added up over the ranges, less what was counted on both sides.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.session import materialize

HASH_BYTES = 16
ID_BYTES = HASH_BYTES + 4
# Members with one key are listed in blocks of this many consecutive conversation ids.
BLOCK_IDS = 1 << 16
RANGE_KEYS = 10_000
RANGE_BYTES = 8 * 1024 * 1024

ROOT = bytes(HASH_BYTES)
NO_MEMBERS = hashlib.sha256().hexdigest()


# -- the radix tree ---------------------------------------------------------------------------


class Sorted:
    """Up to 16 children beside their sorted bytes."""

    def __init__(self):
        self.bytes, self.children = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.children[at]

    def put(self, byte: int, child: Node) -> Sorted | Indexed:
        at = bisect_left(self.bytes, byte)
        if self.bytes[at : at + 1] == bytes([byte]):
            self.children[at] = child
            return self
        if len(self.bytes) == 16:
            return Indexed(self).put(byte, child)
        self.bytes.insert(at, byte)
        self.children.insert(at, child)
        return self


class Indexed:
    """Up to 48 children behind an index of all bytes."""

    def __init__(self, smaller: Sorted):
        self.index, self.children = bytearray(256), list(smaller.children)
        for place, byte in enumerate(smaller.bytes):
            self.index[byte] = place + 1

    def get(self, byte: int) -> Node | None:
        place = self.index[byte]
        return self.children[place - 1] if place else None

    def put(self, byte: int, child: Node) -> Indexed | Direct:
        if self.index[byte]:
            self.children[self.index[byte] - 1] = child
            return self
        if len(self.children) == 48:
            return Direct(self).put(byte, child)
        self.children.append(child)
        self.index[byte] = len(self.children)
        return self


class Direct:
    """A slot for the child of every byte."""

    def __init__(self, smaller: Indexed):
        self.children = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.children[byte]

    def put(self, byte: int, child: Node) -> Direct:
        self.children[byte] = child
        return self


class Node:
    """Bytes without a branch, the value of the key that ends with them, and what follows."""

    __slots__ = ("prefix", "value", "next")

    def __init__(self, prefix: bytes, value: object = None):
        self.prefix, self.value, self.next = prefix, value, Sorted()


def insert(root: Node, key: bytes, value: object) -> None:
    """Add a key below ``root``, whose own prefix is empty."""
    node, at = root, 0
    while at < len(key):
        child = node.next.get(key[at])
        if child is None:
            node.next = node.next.put(key[at], Node(key[at:], value))
            return
        shared = len(child.prefix) if key.startswith(child.prefix, at) else len(commonprefix([child.prefix, key[at:]]))
        if shared < len(child.prefix):
            fork = Node(child.prefix[:shared])
            child.prefix = child.prefix[shared:]
            fork.next.put(child.prefix[0], child)
            node.next = node.next.put(key[at], fork)
            child = fork
        node, at = child, at + shared
    node.value = value


# -- one range of keys ------------------------------------------------------------------------


class Members(NamedTuple):
    """The conversations that are one key: smallest id, number, and a digest of their ids."""

    conv_id: int | None
    count: int
    digest: str


class Prefix:
    """A node of the conversation tree, as far as one range of keys knows it."""

    __slots__ = ("id", "parent", "depth", "text_bytes", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "digest", "shared")

    def __init__(self, own_id: bytes, parent: Prefix | None, text_bytes: int):
        self.id, self.parent, self.text_bytes = own_id, parent, text_bytes
        self.depth = parent.depth + 1 if parent else 0
        self.conv_id, self.digest, self.shared = None, None, False
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0

    def add(self, conv_id: int | None, count: int) -> None:
        self.n_convs += count
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id


def step(above: bytes, turn: bytes) -> bytes:
    """The id of the node that a turn leads to."""
    return hashlib.blake2b(above + turn, digest_size=HASH_BYTES).digest()


def size_of(turn: bytes) -> int:
    return int.from_bytes(turn[HASH_BYTES:], "big")


def prefixes(keys: list[tuple[bytes, Members]]) -> list[Prefix]:
    """The nodes for a range of different keys in ascending order, parents before children."""
    root = Node(b"")
    for key, members in keys:
        insert(root, key, members)
    top = Prefix(ROOT, None, 0)
    found, waiting, ends = [top], [(root, top, b"")], {}
    while waiting:
        node, place, rest = waiting.pop()
        path = rest + node.prefix
        whole = len(path) - len(path) % ID_BYTES
        for at in range(0, whole, ID_BYTES):
            turn = path[at : at + ID_BYTES]
            place = Prefix(step(place.id, turn), place, size_of(turn))
            found.append(place)
        if node.value is not None:
            place.add(node.value.conv_id, node.value.count)
            place.digest = node.value.digest
            ends[id(node.value)] = place
        waiting += [(child, place, path[whole:]) for child in node.next.children if child is not None]
    for place in reversed(found):
        place.n_leaves = place.n_leaves or 1
        place.saved += (place.n_convs - 1) * place.text_bytes
        if place.parent:
            place.parent.add(place.conv_id, place.n_convs)
            place.parent.n_children += 1
            place.parent.n_leaves += place.n_leaves
            place.parent.saved += place.saved
    for _, members in (keys[0], keys[-1]):
        place = ends[id(members)]
        while place and not place.shared:
            place.shared, place = True, place.parent
    return found


def _ranges(batches: Iterable[pa.RecordBatch], range_keys: int) -> Iterator[list[tuple[bytes, Members]]]:
    """The sorted keys with all their members, a bounded number of keys at a time."""
    keys, size = [], 0
    key = smallest = digest = None
    count = listed = 0
    for batch in batches:
        for next_key, first, n, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if next_key != key:
                if key is not None:
                    keys.append((key, Members(smallest, count, digest.hexdigest())))
                    size += len(key)
                    if len(keys) == range_keys or size > RANGE_BYTES:
                        yield keys
                        keys, size = [], 0
                key, smallest, digest, count, listed = next_key, None, hashlib.sha256(), 0, 0
            if ids:
                digest.update((b"," if listed else b"") + ids.encode())
                listed += 1
                smallest = first if smallest is None else smallest
            count += n
    if key is not None:
        yield [*keys, (key, Members(smallest, count, digest.hexdigest()))]


_NODE = (
    "id binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, shared boolean, range long, first_key binary, last_key binary"
)
_KINDS = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = [pa.array([row[i] for row in rows], _KINDS[kind]) for i, (_, kind) in enumerate(fields)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def _build(batches: Iterable[pa.RecordBatch], range_keys: int) -> Iterator[pa.RecordBatch]:
    """The nodes of every range. A node that another range may share has no final figures yet, so its
    children leave their ``parent_conv_id`` open. The root's row carries the range's first and last key."""
    number = TaskContext.get().partitionId() << 32
    for keys in _ranges(batches, range_keys):
        rows = []
        for p in prefixes(keys):
            above = p.parent
            known = above.conv_id if above and not above.shared else None
            ends = (keys[0][0], keys[-1][0]) if above is None else (None, None)
            figures = (p.depth, p.conv_id, known, p.n_convs, p.n_children, p.n_leaves, p.saved, p.digest, p.shared)
            rows.append((p.id, above.id if above else None, *figures, number, *ends))
        yield _table(rows, _NODE)
        number += 1


# -- nodes that ranges share ------------------------------------------------------------------

_FIX = "id binary, n_children long, n_leaves long, saved_tokens long"


def _counted_twice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of neighbouring keys in different ranges, what their common nodes count too much or too little."""
    for batch in batches:
        rows = []
        for last, first in zip(*(column.to_pylist() for column in batch.columns)):
            both = len(commonprefix([last, first])) // ID_BYTES * ID_BYTES
            turns = [last[at : at + ID_BYTES] for at in range(0, both, ID_BYTES)]
            ids = [ROOT]
            for turn in turns:
                ids.append(step(ids[-1], turn))
            # Where the last key ends, its range took the node for a leaf.
            leaf, saved = -int(len(last) == both), 0
            for depth in range(len(turns), -1, -1):
                saved += size_of(turns[depth - 1]) if depth else 0
                rows.append((ids[depth], -int(depth < len(turns)), leaf, saved))
        yield _table(rows, _FIX)


def conversation_tree(conversations: DataFrame, range_keys: int = RANGE_KEYS) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on, as one row.

    ``conversations`` has one row per conversation: conv_id and turns, an array of role and text.
    Returns conv_id (the smallest member, a conversation that begins so), depth (turns), parent_conv_id,
    n_convs (members), n_children, n_leaves (childless nodes below, or the node itself), saved_tokens (UTF-8 bytes of
    the last texts, summed over the subtree, that members need not store again) and ends_sha256 (of the
    ids of the members that end here, ascending and joined by commas).

    Null turns count as none, a null role or text as empty. A null conv_id is a member, but not named
    by its id. Rows that repeat a conv_id are members of their own. Other columns are ignored; an
    empty table gives no nodes. A single conversation must fit into a task's memory.
    """

    def turn_id(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    key = F.unhex(F.array_join(F.transform(F.coalesce("turns", F.array()), turn_id), ""))
    block = F.floor(F.col("conv_id") / F.lit(BLOCK_IDS))
    members = materialize(
        conversations.select(key.alias("key"), F.col("conv_id").cast("long").alias("conv_id"))
        .groupBy("key", block.alias("block"))
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")),
        "conversation_keys",
    )
    ordered = members.repartitionByRange("key").sortWithinPartitions("key", "block").select("key", "conv_id", "n", "ids")
    nodes = materialize(ordered.mapInArrow(lambda batches: _build(batches, range_keys), _NODE), "conversation_ranges")

    in_order = Window.orderBy("range")
    borders = nodes.filter("first_key IS NOT NULL").select("last_key", F.lead("first_key").over(in_order).alias("first_key"))
    fixes = borders.filter("first_key IS NOT NULL").mapInArrow(_counted_twice, _FIX)
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    shared = materialize(
        nodes.filter("shared")
        .unionByName(fixes, allowMissingColumns=True)
        .groupBy("id")
        .agg(*[F.max(c).alias(c) for c in ("parent", "depth", "ends_sha256")], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures]),
        "shared_nodes",
    )
    own = nodes.filter("NOT shared")
    parents = shared.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below_shared = own.filter("parent_conv_id IS NULL").drop("parent_conv_id").unionByName(shared, allowMissingColumns=True)
    result = own.filter("parent_conv_id IS NOT NULL").unionByName(below_shared.join(parents, "parent", "left"), allowMissingColumns=True)
    return result.select(
        "conv_id", "depth", "parent_conv_id", *figures, F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")
    )


def turn_lists(rows: DataFrame) -> DataFrame:
    """conv_id and turns (array of role and text) from one row per turn, in the order of ``turn``, null first.

    Equal turn numbers and repeated rows are all kept, in the order of role and text. A null role or
    text is empty. The rows without a conv_id are one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.sort_array(F.collect_list(turn))
    return rows.groupBy("conv_id").agg(F.transform(turns, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
