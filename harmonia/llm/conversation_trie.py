"""The prefix tree of conversations: what their shared openings have in common, and what sharing them saves.

Each turn gets an id from its role and text, so a conversation is a row of ids.
Rows are dealt by ranges, and a task sorts its own as padded matrices: where a
column or one before it differs from the row above, a node starts.  The nodes
on the first and last row of a range may go on in its neighbours, so these few
are put together afterwards, in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.session import stage

# Turns that a matrix holds of each conversation at a time.
WIDTH = 16
# Turns that a task sorts, about, and the fewest conversations worth a task of their own.
RANGE_TURNS = 1_000_000
RANGE_CONVERSATIONS = 1000
# Stands for an absent turn and comes before all ids.
ABSENT = np.iinfo(np.int64).min

NODES = (
    "shard int, last boolean, depth bigint, conv_id bigint, parent_conv_id bigint, parent_last boolean, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, ends string, one bigint, two bigint, size bigint"
)
JOINED = (
    "depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string, shards array<int>, lasts array<boolean>"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Paths:
    """Conversations as rows of turn ids, each id being two numbers."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.conv = table["conv_id"].to_numpy()
        self.counts = table["n_turns"].to_numpy().astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        ids, sizes = (pa.chunked_array(table[name]).combine_chunks().flatten().to_numpy() for name in ("ids", "sizes"))
        self.ids = np.append(ids, [ABSENT, ABSENT]).reshape(-1, 2)
        self.sizes = sizes

    def matrix(self, rows: np.ndarray, depth: int) -> np.ndarray:
        """The ids of the next WIDTH turns after ``depth``, two columns a turn, padded with ABSENT."""
        turn = depth + np.arange(WIDTH)
        at = np.where(turn < self.counts[rows, None], self.first[rows, None] + turn, len(self.ids) - 1)
        return self.ids[at].reshape(len(rows), -1)

    def sort(self) -> None:
        """Put rows into the order of their turn ids, a shorter one before its continuations, and of conv_id."""
        n = len(self.conv)
        # How many rows come before all those that are equal so far.
        place = np.zeros(n, np.int64)
        for depth in range(0, int(self.counts.max()), WIDTH):
            alike = np.bincount(place, minlength=n) > 1
            going_on = np.bincount(place[self.counts > depth], minlength=n) > 0
            rows = np.flatnonzero((alike & going_on)[place])
            if not len(rows):
                break
            ids = self.matrix(rows, depth)
            order = np.lexsort((*ids.T[::-1], place[rows]))
            rows, ids = rows[order], ids[order]
            old = np.append(True, np.diff(place[rows]) != 0)
            new = old | np.append(True, (ids[1:] != ids[:-1]).any(axis=1))
            here = np.arange(len(rows))
            place[rows] += np.maximum.accumulate(here * new) - np.maximum.accumulate(here * old)
        order = np.lexsort((self.conv, place))
        self.conv, self.counts, self.first = self.conv[order], self.counts[order], self.first[order]


@dataclass
class Level:
    """The nodes of one depth in order; sums over children leave out those that may go on in other ranges."""

    row: np.ndarray  # of its first member
    conv: np.ndarray
    n: np.ndarray
    ended: np.ndarray
    size: np.ndarray
    open: np.ndarray  # whether it may go on in another range
    above: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    children: np.ndarray | None = None
    leaves: np.ndarray | None = None
    saved: np.ndarray | None = None


def _level(paths: Paths, depth: int, members: np.ndarray, starts: np.ndarray) -> Level:
    first = np.flatnonzero(starts)
    row = members[first]
    n = np.diff(np.append(first, len(members)))
    last = len(paths.conv) - 1
    return Level(
        row=row,
        conv=np.minimum.reduceat(paths.conv[members], first),
        n=n,
        ended=np.add.reduceat((paths.counts[members] == depth).astype(np.int64), first),
        size=paths.sizes[paths.first[row] + depth - 1].astype(np.int64) if depth else np.zeros(1, np.int64),
        open=(row == 0) | (members[first + n - 1] == last),
    )


def levels_of(paths: Paths) -> list[Level]:
    """The nodes of sorted paths, by depth."""
    everyone = np.arange(len(paths.conv))
    levels = [_level(paths, 0, everyone, everyone == 0)]
    changed = everyone == 0
    for depth in range(0, int(paths.counts.max()), WIDTH):
        rows = np.flatnonzero(paths.counts > depth)
        ids = paths.matrix(rows, depth)
        differs = np.ones((len(rows), WIDTH), bool)
        differs[1:] = (ids[1:] != ids[:-1]).reshape(-1, WIDTH, 2).any(axis=2) | (np.diff(rows) > 1)[:, None]
        differs[:, 0] |= changed[rows]
        starts = np.logical_or.accumulate(differs, axis=1)
        changed[rows] = starts[:, -1]
        for column in range(WIDTH):
            has = paths.counts[rows] > depth + column
            if not has.any():
                break
            levels.append(_level(paths, depth + column + 1, rows[has], starts[has, column]))
    for upper, level in zip(levels, levels[1:]):
        level.above = np.searchsorted(upper.row, level.row, "right") - 1
    _sum_up(levels)
    return levels


def _sum_up(levels: list[Level]) -> None:
    for level, lower in zip(reversed(levels), [None, *reversed(levels[1:])]):
        sums = np.zeros((3, len(level.row)), np.int64)
        if lower is not None:
            parts = np.flatnonzero(np.append(True, np.diff(lower.above) != 0))
            whole = ~lower.open
            values = np.stack([np.ones(len(whole), np.int64), lower.leaves, lower.saved]) * whole
            sums[:, lower.above[parts]] = np.add.reduceat(values, parts, axis=1)
        level.children, level.leaves, level.saved = sums
        whole = ~level.open
        level.leaves[whole & (level.children == 0)] = 1
        level.saved[whole] += ((level.n - 1) * level.size)[whole]


def _listed(conv: np.ndarray) -> str:
    return ",".join(map(str, conv.tolist()))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range; those that may go on in others carry parts to put together."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    paths = Paths(pa.Table.from_batches(batches))
    paths.sort()
    shard, nobody = TaskContext.get().partitionId(), _digest("")
    upper = None
    for depth, level in enumerate(levels_of(paths)):
        ends = [_listed(paths.conv[row : row + n]) if n else "" for row, n in zip(level.row.tolist(), level.ended.tolist())]
        key = paths.ids[paths.first[level.row] + depth - 1] if depth else np.zeros((1, 2), np.int64)
        # A node of the last row only; one that both rows share counts as the first row's.
        last = level.open & (level.row != 0)
        parent_open = upper.open[level.above] & ~level.open if depth else np.zeros(1, bool)
        size = len(level.row)
        yield pa.record_batch(
            {
                "shard": pa.array(np.full(size, shard, np.int32)),
                "last": pa.array(last, mask=~level.open),
                "depth": np.full(size, depth, np.int64),
                "conv_id": level.conv,
                "parent_conv_id": pa.array(upper.conv[level.above] if depth else level.conv, mask=parent_open | level.open),
                "parent_last": pa.array((upper.row != 0)[level.above] if depth else last, mask=~parent_open),
                "n_convs": level.n.astype(np.int64),
                "n_children": level.children,
                "n_leaves": level.leaves,
                "saved_tokens": level.saved,
                "ends_sha256": pa.array([None if o else _digest(e) if e else nobody for o, e in zip(level.open, ends)], pa.string()),
                "ends": pa.array([e if o else None for o, e in zip(level.open, ends)], pa.string()),
                "one": key[:, 0],
                "two": key[:, 1],
                "size": level.size,
            }
        )
        upper = level


@dataclass
class _Open:
    """A node whose members may not all have come yet."""

    depth: int
    key: tuple[int, int]
    size: int
    conv: int
    n: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: object = field(default_factory=hashlib.sha256)
    ended: bool = False
    parts: list[tuple[int, bool]] = field(default_factory=list)
    closed: list[dict] = field(default_factory=list)

    def add(self, row: dict) -> None:
        self.conv = min(self.conv, row["conv_id"])
        self.n += row["n_convs"]
        self.children += row["n_children"]
        self.leaves += row["n_leaves"]
        self.saved += row["saved_tokens"]
        if row["ends"]:
            self.ends.update((("," if self.ended else "") + row["ends"]).encode())
            self.ended = True
        self.parts.append((row["shard"], row["last"]))

    def close(self, parent: _Open | None) -> list[dict]:
        """Its children, whose parent is known now; it waits with its own parent."""
        leaves, saved = self.leaves if self.children else 1, self.saved + (self.n - 1) * self.size
        found = {
            "depth": self.depth, "conv_id": self.conv, "parent_conv_id": None, "n_convs": self.n,
            "n_children": self.children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": self.ends.hexdigest(),
            "shards": [shard for shard, _ in self.parts], "lasts": [last for _, last in self.parts],
        }
        ready = [child | {"parent_conv_id": self.conv} for child in self.closed]
        if parent is None:
            return [*ready, found]
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved
        parent.closed.append(found)
        return ready


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole nodes from the parts of ranges, which come in order."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
        + [("ends_sha256", pa.string()), ("shards", pa.list_(pa.int32())), ("lasts", pa.list_(pa.bool_()))]
    )
    path: list[_Open] = []

    def closed(depth: int) -> list[dict]:
        rows = []
        while len(path) > depth:
            node = path.pop()
            rows += node.close(path[-1] if path else None)
        return rows

    for batch in batches:
        rows = []
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            depth, key = row["depth"], (row["one"], row["two"])
            if len(path) <= depth or path[depth].key != key:
                rows += closed(depth)
                path.append(_Open(depth, key, row["size"], row["conv_id"]))
            path[depth].add(row)
        yield pa.RecordBatch.from_pylist(rows, schema)
    yield pa.RecordBatch.from_pylist(closed(0), schema)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as the ids of its turns in order, and the UTF-8 bytes of their texts."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    least = F.lit(int(ABSENT) + 1)
    turn = F.struct(
        "turn",
        F.greatest(F.xxhash64(role, text), least).alias("one"),
        F.greatest(F.xxhash64(F.lit(1), text, role), least).alias("two"),
        F.octet_length(text).alias("size"),
    )
    paths = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        ids = conversations.select("conv_id").where("conv_id is not null").distinct()
        paths = ids.join(paths, "conv_id", "full")
    return paths.select(
        "conv_id",
        F.coalesce(F.size("turns"), F.lit(0)).alias("n_turns"),
        F.coalesce(F.flatten(F.transform("turns", lambda t: F.array(t["one"], t["two"]))), F.array().cast("array<bigint>")).alias("ids"),
        F.coalesce(F.col("turns.size"), F.array().cast("array<int>")).alias("sizes"),
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct opening (role and text of the first turns) of any length, from the empty one on.

    ``turns`` needs conv_id (bigint), turn (anything that sorts, null first), role and text;
    null role or text counts as empty.  Turns of one number come in a fixed order that their
    role and text decide, and repeated rows are turns of their own.  ``conversations``
    names conv_ids that count even without turns.  Rows without a conv_id are left
    out; without any conversation there are no nodes.

    Returns conv_id (the smallest one that starts so), depth (turns), parent_conv_id (null
    at the top), n_convs (conversations that start so), n_children, n_leaves (openings below, or
    itself, that nothing continues), saved_tokens (over itself and all below: bytes of the last
    text times the conversations beyond the first) and ends_sha256 (of the comma-joined conv_ids,
    ascending, that end here).

    A task holds 20 bytes for each turn of a conversation.  The conv_ids that end at one node
    pass through one task as text, since SHA-256 goes from start to end.
    """
    paths = stage(turn_paths(turns, conversations), "paths")
    n, n_turns = paths.agg(F.count("*"), F.coalesce(F.sum("n_turns"), F.lit(0))).first()
    cores = turns.sparkSession.sparkContext.defaultParallelism
    ranges = max(1, -(-n_turns // RANGE_TURNS), min(cores, n // RANGE_CONVERSATIONS))
    nodes = stage(paths.repartitionByRange(ranges, "ids", "conv_id").mapInArrow(_nodes, NODES), "nodes")
    parts = nodes.where("last is not null").repartition(1).sortWithinPartitions("shard", "last", "depth")
    joined = stage(parts.mapInArrow(_joined, JOINED), "joined")
    whole = nodes.where("last is null")
    parents = joined.select(
        (F.col("depth") + 1).alias("depth"),
        F.col("conv_id").alias("above"),
        F.inline(F.arrays_zip(F.col("shards").alias("shard"), F.col("lasts").alias("parent_last"))),
    )
    below_parts = whole.where("parent_last is not null").join(parents, ["shard", "parent_last", "depth"])
    return (
        whole.where("parent_last is null").select(*COLUMNS)
        .union(below_parts.withColumn("parent_conv_id", F.col("above")).select(*COLUMNS))
        .union(joined.select(*COLUMNS))
    )
