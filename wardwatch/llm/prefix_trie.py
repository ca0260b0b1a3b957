"""A prefix trie of conversations: which opening turns they share, and what sharing them would save.

Every distinct sequence of opening turns is a node. Conversations are sorted by their turns, so that those below one node stand
together, and each task takes a range of them in blocks. In a block every conversation starts as a component of its own.
The neighbours' common prefixes are edges, which join components from the deepest to the shallowest (union-find); every
join makes the node where the conversations part, and the turns between two such nodes are nodes with a single child.

Only nodes on a block's first or last conversation can go on in another block. Each block's forest is contracted to those, with
partial sums. Sums over all blocks, less what two neighbouring blocks both counted along the prefix that they share, give the whole node.
However many conversations share their opening, no task holds more than a block of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardwatch.operators.common import small_side
from wardwatch.session import Materializer

#: A block ends at this many conversations, or bytes of their turns' digests.
BLOCK_ROWS, BLOCK_BYTES = 20_000, 1 << 24
_DIGEST = 16
_NO_ENDS = hashlib.sha256().hexdigest()

# Kinds of rows: whole nodes, parts of nodes that several blocks share, the ids that end at such a node, and the first
# and last conversation of a task.
_NODE, _PART, _ENDS, _EDGE = range(4)
_PIECES = pa.schema([
    ("kind", pa.int32()), ("task", pa.int32()), ("key", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()),
    ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.string()), ("path", pa.binary()),
    ("sizes", pa.list_(pa.int64())), ("last", pa.bool_())])


def order_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``turns``, a digest and the UTF-8 bytes of each turn in order.

    Null turns come first; equal ones follow by role, then text. Null roles and texts are
    empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("head"), digest.alias("key"),
                    F.octet_length(text).cast("long").alias("n_bytes"))
    return (turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"].alias("key"), t["n_bytes"].alias("n_bytes"))).alias("turns")))


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two conversations have in common."""
    low, high = 0, min(len(a), len(b)) // _DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _DIGEST:middle * _DIGEST] == b[low * _DIGEST:middle * _DIGEST]:
            low = middle
        else:
            high = middle - 1
    return low


def _keys(path: bytes, depth: int) -> list[bytes]:
    """The name of each prefix of a conversation, up to ``depth`` turns."""
    state, keys = hashlib.md5(), []
    for d in range(depth + 1):
        keys.append(state.digest())
        state.update(path[d * _DIGEST:(d + 1) * _DIGEST])
    return keys


def _seam(before: tuple[bytes, list], after: tuple[bytes, list]) -> list[dict]:
    """What to take off the sums of the nodes that two neighbouring blocks share."""
    shared, rows, saved = _shared(before[0], after[0]), [], 0
    keys = _keys(before[0], shared)
    for d in range(shared, -1, -1):
        saved += before[1][d - 1] if d else 0
        rows.append({"kind": _PART, "key": keys[d], "depth": d, "n_convs": 0, "n_children": -int(d < shared),
                     "n_leaves": -int(shared == len(before[1])), "saved_tokens": saved})
    return rows


class _Forest:
    """The nodes of one block of sorted conversations."""

    def __init__(self, paths: list[bytes], sizes: list[list], ids: list[list]):
        n = len(paths)
        self.sizes, self.ids, self.last = sizes, ids, n - 1
        self.first_keys, self.last_keys = _keys(paths[0], len(sizes[0])), _keys(paths[-1], len(sizes[-1]))
        self.rows: list[dict] = []
        # Components by their root: the interval of conversations, and the node at its top that is still growing.
        self.root, self.left, self.right = list(range(n)), list(range(n)), list(range(n))
        self.top = [len(s) for s in sizes]
        self.members, self.least = [len(i) for i in ids], [i[0] for i in ids]
        self.below, self.leaves, self.children = [0] * n, [0] * n, [[] for _ in range(n)]
        shared = [0, *(_shared(a, b) for a, b in zip(paths, paths[1:]))]
        for i in sorted(range(1, n), key=shared.__getitem__, reverse=True):
            self._join(i - 1, i, shared[i])
        self._finish(self._find(0), -1)

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def _join(self, i: int, j: int, depth: int) -> None:
        a, b = self._find(i), self._find(j)
        self._finish(a, depth)
        self._finish(b, depth)
        if len(self.children[a]) < len(self.children[b]):
            a, b = b, a
        self.root[b] = a
        self.children[a] += self.children[b]
        for sums in (self.members, self.below, self.leaves):
            sums[a] += sums[b]
        self.left[a], self.right[a] = min(self.left[a], self.left[b]), max(self.right[a], self.right[b])
        self.least[a] = min(self.least[a], self.least[b])

    def _finish(self, c: int, depth: int) -> None:
        """Write the component's nodes that lie deeper than ``depth``."""
        left, members = self.left[c], self.members[c]
        sizes = self.sizes[left]
        while self.top[c] > depth:
            d, at = self.top[c], len(self.rows)
            saved = self.below[c] + ((members - 1) * sizes[d - 1] if d else 0)
            self.leaves[c] = self.leaves[c] or 1
            row = {"kind": _NODE, "conv_id": self.least[c], "depth": d, "n_convs": members, "n_children": len(self.children[c]),
                   "n_leaves": self.leaves[c], "saved_tokens": saved}
            if left == 0 or self.right[c] == self.last:
                row |= {"kind": _PART, "key": (self.first_keys if left == 0 else self.last_keys)[d]}
            self.rows.append(row)
            if len(sizes) == d:
                ends = ",".join(map(str, self.ids[left]))
                if row["kind"] == _PART:
                    self.rows.append({"kind": _ENDS, "key": row["key"], "conv_id": self.ids[left][0], "ends": ends})
                else:
                    row["ends"] = hashlib.sha256(ends.encode()).hexdigest()
            for child in self.children[c]:
                self.rows[child] |= {"parent": row["key"]} if row["kind"] == _PART else {"parent_conv_id": row["conv_id"]}
            self.children[c], self.below[c], self.top[c] = [at], saved, d - 1


def _record(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(f.name) for r in rows], f.type) for f in _PIECES], schema=_PIECES)


def _grow(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """The forests of one task's sorted conversations."""
    task = TaskContext.get().partitionId()
    paths, sizes, ids, n, size, before = [], [], [], 0, 0, None

    def flush() -> Iterator[pa.RecordBatch]:
        rows = _Forest(paths, sizes, ids).rows
        rows += _seam(before, (paths[0], sizes[0])) if before else [
            {"kind": _EDGE, "task": task, "path": paths[0], "sizes": sizes[0], "last": False}]
        yield from (_record(rows[i:i + 20_000]) for i in range(0, len(rows), 20_000))

    for batch in batches:
        for conv, path, turn_sizes in zip(*(batch[c].to_pylist() for c in ("conv_id", "path", "sizes"))):
            if n >= block_rows or size >= BLOCK_BYTES:
                yield from flush()
                before = (paths[-1], sizes[-1])
                paths, sizes, ids, n, size = [], [], [], 0, 0
            if not paths or paths[-1] != path:
                paths.append(path)
                sizes.append(turn_sizes)
                ids.append([])
                size += len(path)
            ids[-1].append(conv)
            n += 1
    if paths:
        yield from flush()
        yield _record([{"kind": _EDGE, "task": task, "path": paths[-1], "sizes": sizes[-1], "last": True}])


def _mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _record(_seam((row["path"], row["sizes"]), (row["next_path"], row["next_sizes"])))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest over the id lists of each node, which come sorted."""
    key, state = None, None
    for batch in batches:
        done = []
        for k, ends in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if k == key:
                state.update(b",")
            else:
                if state:
                    done.append((key, state.hexdigest()))
                key, state = k, hashlib.sha256()
            state.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([e for _, e in done], pa.string())],
                                         names=["key", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "ends_sha256"])


def build_trie(conversations: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All nodes of the trie over conversations as :func:`order_turns` gives them; those without turns end at the root.

    A node has ``conv_id``, the smallest conversation through it; ``depth``, its turns; ``parent_conv_id``; ``n_convs`` that pass
    through or end; ``n_children``; ``n_leaves`` without children at or below it; ``saved_tokens``, the UTF-8
    bytes of text at or below it that need not be stored again; and ``ends_sha256``, the digest of the
    comma-joined ids that end there. Without conversations there are no nodes.
    """
    work, schema = Materializer(conversations.sparkSession, "prefix-trie"), from_arrow_schema(_PIECES)
    paths = work.save(conversations.select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), "")).alias("path"),
        F.transform("turns", lambda t: t["n_bytes"]).alias("sizes")), "paths")
    pieces = work.save(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                       .mapInArrow(partial(_grow, block_rows=block_rows), schema), "pieces")

    # Each task's last conversation meets the first one of the next task that had any. Only task numbers reach the driver.
    edges = pieces.where(F.col("kind") == _EDGE)
    tasks = sorted(r["task"] for r in edges.where("last").select("task").collect())
    follows = conversations.sparkSession.createDataFrame(list(zip(tasks, tasks[1:])), "task int, next int")
    after = edges.where("not last").select(F.col("task").alias("next"), F.col("path").alias("next_path"), F.col("sizes").alias("next_sizes"))
    seams = edges.where("last").select("task", "path", "sizes").join(follows, "task").join(after, "next").mapInArrow(_mend, schema)

    total = lambda c: F.sum(c).alias(c)
    ends = (pieces.where(F.col("kind") == _ENDS).select("key", "conv_id", "ends").repartition("key")
            .sortWithinPartitions("key", "conv_id").mapInArrow(_hash_ends, "key binary, ends_sha256 string"))
    shared = work.save(pieces.where(F.col("kind") == _PART).union(seams).groupBy("key").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        total("n_convs"), total("n_children"), total("n_leaves"), total("saved_tokens")).join(ends, "key", "left"), "shared-nodes")
    parents = small_side(shared.select(F.col("key").alias("parent"), F.col("conv_id").alias("_parent_conv_id")))
    columns = ["parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = pieces.where(F.col("kind") == _NODE).withColumnRenamed("ends", "ends_sha256").select(columns).union(
        shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """The trie of a table of turns (``conv_id, turn, role, text``); see :func:`order_turns` and :func:`build_trie`."""
    return build_trie(order_turns(turns))
