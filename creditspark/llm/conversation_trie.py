"""Prefix trie of conversations: which openings they share, and how many tokens a cache of shared openings would save.

A node is a distinct sequence of first turns; the conversations that start with it are its members. Sorted by their
turns, the members of a node are neighbours, and any two of them share at least its depth. So each shard of the sorted
conversations keeps, for each row, the length of the prefix it shares with the row before, and a sparse table of the
smallest length over every run of 1, 2, 4, ... rows. From the row where a prefix first appears, one binary search to the
right finds its last member; another to the left finds the row where its parent first appears. In that order a
subtree is one run, and its sums are differences of running totals.

A shard has at most SHARD_ROWS rows, so no opening is too common for one task: a node that crosses the border of a
shard is counted in parts, which are added up. Copies of a whole conversation are merged while they are sorted.

A null role or text is empty. Turns come in order of their number, null first, then role, then a digest of the text. An
empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditspark.session import stored

SHARD_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"
TURN = 16  # bytes of a turn's digest
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

RUN = "path binary, words array<int>, conv_id long, n long, ids string"
NODE = (
    "depth int, node string, parent string, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, the digest and number of words of each turn in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"),
        F.col("turn"),
        role.alias("role"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    ordered = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["digest"], t["words"])).alias("turns"))


def merge_copies(batches):
    """Sorted rows (path, words, conv_id) to one row per path and batch, with the ids of its conversations."""
    for batch in batches:
        paths = batch.column(0).to_pylist()
        first = [i for i, path in enumerate(paths) if i == 0 or path != paths[i - 1]]
        ids = batch.column(2).to_pylist()
        ends = [*first[1:], len(paths)]
        rows = pa.array(first, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(k).take(rows) for k in range(3)),
                pa.array([b - a for a, b in zip(first, ends, strict=True)], pa.int64()),
                pa.array([",".join(map(str, ids[a:b])) for a, b in zip(first, ends, strict=True)], pa.string()),
            ],
            ["path", "words", "conv_id", "n", "ids"],
        )


class RangeMinimum:
    """Smallest value of any run of an array, from the smallest of every run of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            half, last = 1 << (len(self.levels) - 1), self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Smallest of the values from ``start`` to ``end``, both included."""
        level = np.log2(end - start + 1).astype(int)
        out = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            rows = level == k
            out[rows] = np.minimum(self.levels[k][start[rows]], self.levels[k][end[rows] - (1 << k) + 1])
        return out

    def last_at_least(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The farthest position that is reached from ``start`` to the right past values of ``bound`` or more only."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            after = np.minimum(at + 1, len(self.levels[k]) - 1)
            at = np.where((at + 1 < len(self.levels[k])) & (self.levels[k][after] >= bound), at + (1 << k), at)
        return at

    def first_at_least(self, start: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """The farthest position to the left of ``start`` with only values of ``bound`` or more after it."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            before = at - (1 << k) + 1
            at = np.where((before > 0) & (self.levels[k][np.clip(before, 0, len(self.levels[k]) - 1)] >= bound), at - (1 << k), at)
        return at


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """For each path but the first: how many first turns it shares with the path before."""
    size = np.array([len(p) // TURN for p in paths], np.int64)
    turns = np.frombuffer(b"".join(paths), np.dtype((np.void, TURN)))
    start = np.cumsum(size) - size
    out = np.zeros(max(len(paths) - 1, 0), np.int64)
    rows, depth = np.flatnonzero(np.minimum(size[1:], size[:-1]) > 0), 0
    while len(rows):
        rows = rows[turns[start[rows] + depth] == turns[start[rows + 1] + depth]]
        depth += 1
        out[rows] = depth
        rows = rows[np.minimum(size[rows], size[rows + 1]) > depth]
    return out


def shard_nodes(shard: pd.DataFrame) -> pd.DataFrame:
    """All nodes with a member in a shard, and what the shard's rows add to them.

    Rows without conversations stand for the neighbours on either side. Nodes that reach over the border carry a
    digest in ``node``, so do their children in ``parent``.
    """
    shard = shard.sort_values("line")
    here = shard["n"].to_numpy() > 0
    before, after = not here[0], not here[-1]
    paths = shard["path"].tolist()
    common = np.concatenate([[-1] * (not before), shared_turns(paths), [-1] * (not after)]).astype(np.int64)
    real = shard[here]
    paths, n, total = real["path"].tolist(), real["n"].to_numpy(), len(real)
    size = np.array([len(p) // TURN for p in paths], np.int64)
    lcp, to_next = common[:total], common[1 : total + 1]

    # Nodes in the order of their first row, then depth: the first row of the shard brings all of its prefixes.
    lowest = np.append(0, lcp[1:] + 1)
    new = size - lowest + 1
    offset = np.concatenate([[0], np.cumsum(new)])
    row = np.repeat(np.arange(total), new)
    depth = np.arange(offset[-1]) - offset[row] + lowest[row]
    opened = depth > lcp[row]

    minimum = RangeMinimum(np.append(-1, lcp[1:]))
    last = minimum.last_at_least(row, depth)
    home = minimum.first_at_least(row, depth - 1)
    parent = np.where(depth > 0, offset[home] + depth - 1 - lowest[home], -1)
    crosses = ~opened | ((last == total - 1) & (depth <= to_next[-1]))

    members = np.concatenate([[0], np.cumsum(n)])
    n_convs = members[last + 1] - members[row]
    smallest = RangeMinimum(real["conv_id"].to_numpy()).least(row, last)
    leaves = np.concatenate([[0], np.cumsum(to_next < size)])
    children = np.bincount(parent[opened & (depth > 0)], minlength=len(row))
    words = np.concatenate([[0], *real["words"]]).astype(np.int64)
    words = np.where(depth > 0, words[(np.cumsum(size) - size)[row] + depth], 0)
    saved = np.concatenate([[0], np.cumsum((n_convs - opened) * words)])

    ends = np.full(len(row), None, object)
    whole = np.flatnonzero((depth == size[row]) & (opened | (lcp[row] < size[row])))
    ids = real["ids"].tolist()
    for node in whole.tolist():
        first, stop = row[node], row[node] + 1
        while stop < total and paths[stop] == paths[first]:
            stop += 1
        if stop < total or to_next[-1] < size[first] or len(shard["path"].iloc[-1]) != len(paths[first]):
            ends[node] = hashlib.sha256(",".join(ids[first:stop]).encode()).hexdigest()
    names = np.full(len(row) + 1, None, object)  # the last one is the missing parent of the root
    for node in np.flatnonzero(crosses).tolist():
        names[node] = hashlib.md5(paths[row[node]][: depth[node] * TURN]).hexdigest()
    return pd.DataFrame(
        {
            "depth": depth,
            "node": names[:-1],
            "parent": names[parent],
            "conv_id": smallest,
            "parent_conv_id": pd.array(np.where(parent < 0, 0, smallest[parent]), "Int64"),
            "n_convs": n_convs,
            "n_children": children,
            "n_leaves": leaves[last + 1] - leaves[row],
            "saved_tokens": saved[offset[last + 1]] - saved[:-1],
            "ends_sha256": ends,
        }
    ).assign(parent_conv_id=lambda x: x["parent_conv_id"].mask(parent < 0))


def hash_ids(batches):
    """Hash the ids of each node, whose rows follow one another, without holding them together."""
    name, state = None, None
    for batch in batches:
        done = []
        for node, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node != name:
                if state is not None:
                    done.append((name, state.hexdigest()))
                name, state = node, hashlib.sha256(ids.encode())
            else:
                state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], pa.string()) for k in (0, 1)], ["node", "ends"])
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([state.hexdigest()])], ["node", "ends"])


def prefix_nodes(sequences: DataFrame) -> DataFrame:
    """All nodes of the trie over ``turn_sequences``.

    Per node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` and ``saved_tokens`` of its subtree (words that need not be read again if each node is read once), and
    ``ends_sha256`` of the ids, in order and separated by commas, of the conversations that end here.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), ""))
    rows = sequences.select(path.alias("path"), F.transform("turns", lambda t: t["words"].cast("int")).alias("words"), F.col("conv_id").cast("long").alias("conv_id"))
    ordered = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    runs = stored(ordered.mapInArrow(merge_copies, RUN).withColumn("line", F.monotonically_increasing_id()), "conversation_runs")

    # Rows of one sorted partition share the upper bits of their line.
    within = F.col("line").bitwiseAND(F.lit((1 << 33) - 1))
    runs = runs.withColumn("shard", F.col("line") - within % SHARD_ROWS)
    borders = runs.groupBy("shard").agg(F.min_by("path", "line").alias("first"), F.max_by("path", "line").alias("last"))
    side = Window.orderBy("shard")  # one row for each shard
    borders = stored(borders.select("shard", "first", "last", F.lag("last").over(side).alias("before"), F.lead("first").over(side).alias("after")), "conversation_borders")
    neighbours = borders.select("shard", F.explode(F.array(F.struct(F.lit(-1).alias("line"), F.col("before").alias("path")), F.struct(F.lit((1 << 63) - 1).alias("line"), F.col("after").alias("path")))).alias("b"))
    neighbours = neighbours.select("shard", "b.*", F.lit(0).cast("long").alias("n")).where("path is not null")
    parts = runs.unionByName(neighbours, allowMissingColumns=True).groupBy("shard").applyInPandas(shard_nodes, NODE)
    parts = stored(parts, "conversation_nodes")

    split = borders.where("last = after").select(F.col("last").alias("path")).distinct()
    ids = runs.join(split, "path", "left_semi").select(F.md5("path").alias("node"), "line", "ids")
    ids = ids.repartition("node").sortWithinPartitions("node", "line").select("node", "ids").mapInArrow(hash_ids, "node string, ends string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    crossing = parts.where("node is not null").groupBy("depth", "node").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    crossing = crossing.join(ids, "node", "left").withColumn("ends_sha256", F.coalesce("ends", "ends_sha256")).drop("ends")
    crossing = stored(crossing, "conversation_nodes")
    nodes = parts.where("node is null").unionByName(crossing, allowMissingColumns=True)
    above = crossing.select(F.col("node").alias("parent"), F.col("conv_id").alias("crossing_parent"))
    return nodes.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("crossing_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
