"""The trie of conversations that begin alike, with what each shared beginning saves.

Conversations become paths of turn digests and are sorted. Neighbours share as many turns as
any two conversations do that they stand between, so the trie follows from these numbers
alone: taken from the most shared turns to the fewest, each joins two components of
neighbours at a node. A partition is worked off in blocks. Nodes that reach beyond a block
are few, those on the paths at its ends; their parts are merged across blocks by name.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import in_parts
from strata.session import ensure_checkpoint_dir

#: Bytes of a turn in a path: 16 of its digest, 8 of its length.
TURN = 24

_PARTS = pa.schema(
    [
        ("block", pa.int64()),
        ("name", pa.binary()),
        ("above", pa.binary()),
        ("parent", pa.int64()),
        ("depth", pa.int64()),
        ("least", pa.int64()),
        ("members", pa.int64()),
        ("children", pa.int64()),
        ("leaves", pa.int64()),
        ("saved", pa.int64()),
        ("ends", pa.string()),
    ]
)
_COLUMNS = (
    "block long, name binary, above binary, parent long, depth long, least long, members long, children long, "
    "leaves long, saved long, ends string"
)


def paths(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``id`` and ``path``, ``TURN`` bytes for each turn. Only
    digests of the texts are shuffled."""
    role, text, turn = F.col(role), F.col(text), F.col(turn)
    there = role.isNotNull() | text.isNotNull() | turn.isNotNull()
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    one = F.struct(turn.alias("turn"), role.alias("role"), F.concat(digest, F.lpad(F.hex(F.length(text)), 16, "0")).alias("hex"))
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.when(there, one).alias("one"))
    turns = rows.groupBy("id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    return turns.select("id", F.unhex(F.array_join("turns.hex", "")).alias("path"))


def prefix_trie(df: DataFrame, rows: int = 4096, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included:

    ``conv_id`` (its smallest member), ``depth`` (turns), ``parent_conv_id`` (that of the
    beginning one turn shorter), ``n_convs``, ``n_children``, ``n_leaves`` (beginnings at or
    below it that none continues), ``saved_tokens`` (characters of the last turn's text for
    each member but one, summed at and below it) and ``ends_sha256`` (of the decimal ids of the
    members that end there, ascending, joined by commas).

    Turns are in order of ``turn``, NULL first, then by role and digest; a repeated row is a
    turn of its own. NULL roles and texts are empty. A row with NULL in all three columns is no
    turn, but its conversation counts, if need be without turns. Rows without a key are passed
    over; an empty table has no nodes. ``rows`` is the size of a block. A conversation's
    digests must fit a task; a text must only fit a row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = paths(df, key, turn, role, text).repartitionByRange("path", "id").sortWithinPartitions("path", "id").checkpoint()
    parts = ordered.mapInArrow(_forests(_shared_between(ordered), rows), _COLUMNS).checkpoint()
    open_parts = parts.where("name IS NOT NULL")
    merged = open_parts.repartition("name").sortWithinPartitions("name", "block").mapInArrow(_merge, _COLUMNS).checkpoint()
    # A beginning shared by very many has its id looked up once for each block, not for each child.
    ids = open_parts.select("block", "name").join(merged.select("name", F.col("least").alias("found")), "name")
    nodes = parts.where("name IS NULL").unionByName(merged)
    waiting = nodes.where("above IS NOT NULL").join(ids.withColumnRenamed("name", "above"), ["block", "above"])
    done = nodes.where("above IS NULL").unionByName(waiting.withColumn("parent", F.col("found")).select(*nodes.columns))
    return done.select(
        F.col("least").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.col("ends").alias("ends_sha256"),
    )


def shared_turns(a: bytes, b: bytes) -> int:
    """The number of turns with which both paths begin."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size // TURN
    return int((np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)).argmax()) // TURN


def _shared_between(ordered: DataFrame) -> dict[int, int]:
    """For each partition with rows but the first, the turns that its first path shares with
    the last one before it: one number for each partition."""

    def ends(batches):
        first = last = None
        for batch in batches:
            if len(batch):
                first = batch.column("path")[0].as_py() if first is None else first
                last = batch.column("path")[-1].as_py()
        if first is not None:
            yield pa.record_batch({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last]})

    def compare(batches):
        before = None
        for batch in batches:
            for row in batch.to_pylist():
                shared = -1 if before is None else shared_turns(before, row["first"])
                before = row["last"]
                yield pa.record_batch({"part": [row["part"]], "shared": [shared]})

    found = ordered.select("path").mapInArrow(ends, "part long, first binary, last binary")
    found = found.repartition(1).sortWithinPartitions("part").mapInArrow(compare, "part long, shared long")
    return {row.part: row.shared for row in found.collect()}


def _forests(shared: dict[int, int], rows: int):
    """Builds the nodes of each block of a sorted partition."""
    following = {a: shared[b] for a, b in pairwise(sorted(shared))}

    def build(batches):
        part = TaskContext.get().partitionId()
        left, number = shared.get(part, -1), part << 32
        blocks = (block for block in in_parts(batches, rows) if len(block))
        block = next(blocks, None)
        while block is not None:
            after = next(blocks, None)
            last = block.column("path")[-1].as_py()
            right = following.get(part, -1) if after is None else shared_turns(last, after.column("path")[0].as_py())
            forest = Forest(block.column("id").to_pylist(), block.column("path").to_pylist(), left, right)
            yield pa.RecordBatch.from_pylist([node | {"block": number} for node in forest.nodes()], _PARTS)
            block, left, number = after, right, number + 1

    return build


@dataclass
class Component:
    """Neighbouring paths that meet at ``depth``, and what is known of the node there."""

    start: int
    stop: int
    depth: int
    least: int
    leaves: int
    ends: list[int]
    members: int = 1
    children: int = 0
    saved: int = 0
    below: list[dict] = field(default_factory=list)


class Forest:
    """The trie of a block of sorted paths. ``left`` and ``right`` are the turns that its
    first and last path share with those next to them in other blocks, -1 at the very ends.

    All figures are sums over paths, so those of a node's parts in several blocks add up: a
    turn is new where the path before doesn't share it, and a path ends in a leaf where the
    path after it doesn't continue or repeat it.
    """

    def __init__(self, ids: list[int], paths: list[bytes], left: int, right: int):
        self._paths, self._left, self._right = paths, left, right
        self._edges = [shared_turns(a, b) for a, b in pairwise(paths)]
        sizes = [len(path) // TURN for path in paths]
        self._parts = [
            Component(i, i, size, one, int(after < size), [one])
            for i, (one, size, after) in enumerate(zip(ids, sizes, [*self._edges, right], strict=True))
        ]
        self._root = list(range(len(ids)))
        self._first, self._last = _names(paths[0], left), _names(paths[-1], right)
        self._nodes: list[dict] = []

    def nodes(self) -> list[dict]:
        """One dict for each node, with a ``name`` if other blocks have a part of it too."""
        edges = np.array(self._edges, "i8")
        for i in np.argsort(-edges, kind="stable").tolist():
            self._join(self._find(i), self._find(i + 1), self._edges[i])
        self._rise(self._parts[0], -1)
        return self._nodes

    def _find(self, i: int) -> int:
        root = self._root
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def _join(self, a: int, b: int, depth: int) -> None:
        one, other = self._parts[a], self._parts[b]
        self._rise(one, depth)
        self._rise(other, depth)
        one.stop, one.least = other.stop, min(one.least, other.least)
        one.ends += other.ends
        one.below += other.below
        for name in ("members", "children", "leaves", "saved"):
            setattr(one, name, getattr(one, name) + getattr(other, name))
        self._root[b] = a

    def _rise(self, part: Component, depth: int) -> None:
        """Write the nodes of a component that lie deeper than ``depth``."""
        path = self._paths[part.start]
        while part.depth > depth:
            at = part.depth
            from_left = part.start == 0 and at <= self._left
            to_right = part.stop == len(self._paths) - 1 and at <= self._right
            size = int.from_bytes(path[at * TURN - 8 : at * TURN]) if at else 0
            part.saved += size * (part.members if from_left else part.members - 1)
            name = self._first[at] if from_left else self._last[at] if to_right else None
            ends = ",".join(map(str, part.ends))
            node = {
                "name": name,
                "above": (self._first if from_left else self._last)[at - 1] if name and at else None,
                "parent": None,
                "depth": at,
                "least": part.least,
                "members": part.members,
                "children": part.children,
                "leaves": part.leaves,
                "saved": part.saved,
                "ends": ends if name else hashlib.sha256(ends.encode()).hexdigest(),
            }
            for child in part.below:
                if child["name"] is None:
                    child["above"], child["parent"] = name, None if name else part.least
            self._nodes.append(node)
            part.below, part.ends, part.children, part.depth = [node], [], int(not from_left), at - 1


def _names(path: bytes, depth: int) -> list[bytes]:
    """Digests of the first 0, 1, ... ``depth`` turns of a path."""
    digest, names = hashlib.md5(usedforsecurity=False), []
    for i in range(depth + 1):
        digest.update(path[max(i - 1, 0) * TURN : i * TURN])
        names.append(digest.digest())
    return names


def _merge(batches):
    """Adds up the parts of each node, sorted by name and block."""
    node, digest = None, None

    def written():
        return pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], _PARTS) if node else None

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["name"] != node["name"]:
                if node:
                    yield written()
                node, digest = part, hashlib.sha256(part["ends"].encode())
                continue
            if part["ends"]:
                digest.update(("," if node["ends"] else "").encode() + part["ends"].encode())
                node["ends"] = part["ends"]
            node["least"] = min(node["least"], part["least"])
            for name in ("members", "children", "leaves", "saved"):
                node[name] += part[name]
    if node:
        yield written()
