"""Approximate nearest neighbours by inner product: one hierarchical navigable small-world graph per shard.

Vectors are dealt to shards of bounded size by their hash. A shard's graph is a stack of layers, each a flat array of
neighbours. Queries walk every shard's graph in blocks, what they find is scored again exactly, and the best of all
shards are merged. Vectors that are null, zero, or hold null or non-finite components take no part. Of equal vectors
only the k + 1 with the smallest ids are indexed, since no result can hold more. Ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditspark.session import stored
from creditspark.sources.tables import read_table

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LINKS = 16  # neighbours of a node in the upper layers; twice as many in the lowest
WIDTH = 128  # nodes that a walk keeps
STEP = 4  # nodes that a walk expands at once


def _neighbours(points: np.ndarray, links: int) -> np.ndarray:
    """A flat neighbour array: near nodes, leaving out those closer to a chosen neighbour, then reverse links."""
    n = len(points)
    width = min(3 * links, n - 1)
    table = np.full((n, 2 * links), -1, np.int32)
    if width < 1:
        return table
    for at in range(0, n, 1024):
        block = np.arange(at, min(at + 1024, n))
        likeness = points[block] @ points.T
        likeness[np.arange(len(block)), block] = -np.inf
        near = np.argpartition(-likeness, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(likeness, near, 1), axis=1, kind="stable"), 1)
        own = np.take_along_axis(likeness, near, 1)
        between = np.matmul(points[near], points[near].transpose(0, 2, 1))
        chosen = np.zeros(near.shape, bool)
        for i in range(width):
            hidden = (chosen[:, :i] & (between[:, i, :i] > own[:, i : i + 1])).any(axis=1)
            chosen[:, i] = ~hidden & (chosen[:, :i].sum(axis=1) < links)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :links]  # the nearest of the rest fill free places
        table[block, : order.shape[1]] = np.take_along_axis(near, order, 1)
    source, target = np.repeat(np.arange(n), links), table[:, :links].reshape(-1)
    source, target = source[target >= 0], target[target >= 0]
    rank = np.argsort(-(points[source] * points[target]).sum(axis=1), kind="stable")
    source, target = source[rank], target[rank]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    table[target[place < links], links + place[place < links]] = source[place < links]
    return table


def build_graph(points: np.ndarray, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top down: the nodes of each, and their neighbours as positions in that layer."""
    levels = (-np.log(np.random.default_rng(seed).random(len(points))) / np.log(LINKS)).astype(int)
    layers = []
    for level in range(min(levels.max(initial=0), 6), -1, -1):
        nodes = np.flatnonzero(levels >= level)
        layers.append((nodes.astype(np.int32), _neighbours(points[nodes], LINKS if level else 2 * LINKS)))
    return layers


def _walk(points: np.ndarray, table: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """Best-first walk of all queries at once over one layer; returns the nodes kept, nearest first, -1 where fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), bool)
    seen[:, -1] = True
    kept = np.full((n, width), -1, np.int64)
    kept[:, : start.shape[1]] = start[:, :width]
    seen[rows, kept] = True
    value = np.where(kept >= 0, np.einsum("qkd,qd->qk", points[kept], queries), -np.inf)
    done = kept < 0
    while True:
        order = np.argsort(np.where(done, np.inf, -value), axis=1, kind="stable")[:, :STEP]
        open_ = ~np.take_along_axis(done, order, 1)
        busy = np.flatnonzero(open_.any(axis=1))
        if not len(busy):
            break
        done[rows, order] = True
        chosen = np.where(open_[busy], np.take_along_axis(kept[busy], order[busy], 1), -1)
        new = np.where(chosen[:, :, None] >= 0, table[chosen], -1).reshape(len(busy), -1)
        new.sort(axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        new[seen[busy[:, None], new]] = -1
        seen[busy[:, None], new] = True
        fresh = np.where(new >= 0, np.einsum("qkd,qd->qk", points[new], queries[busy]), -np.inf)
        all_value = np.concatenate([value[busy], fresh], axis=1)
        best = np.argpartition(-all_value, width - 1, axis=1)[:, :width]
        value[busy] = np.take_along_axis(all_value, best, 1)
        kept[busy] = np.take_along_axis(np.concatenate([kept[busy], new], axis=1), best, 1)
        done[busy] = np.take_along_axis(np.concatenate([done[busy], new < 0], axis=1), best, 1)
    return np.take_along_axis(kept, np.argsort(-value, axis=1, kind="stable"), 1)


def search_graph(points: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Walk down the layers; returns positions of the nearest points for each query, -1 where fewer."""
    at = np.zeros((len(queries), 1), np.int64)
    for depth, (nodes, table) in enumerate(layers):
        last = depth == len(layers) - 1
        found = _walk(points[nodes], table, queries, at, width if last else 8)
        if last:
            return np.where(found >= 0, nodes[found], -1)
        below = layers[depth + 1][0]
        at = np.where(found >= 0, np.searchsorted(below, nodes[found]), -1)
        at = np.where(at >= 0, at, at[:, :1])
        at.sort(axis=1)
        at[:, 1:][at[:, 1:] == at[:, :-1]] = -1
        at = -np.sort(-at, axis=1)
    return at


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: all components finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pack_block(key: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return key.to_numpy(), vectors.values.to_numpy().reshape(len(key), -1) if len(key) else np.zeros((0, 1))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each row where ``is_query`` holds, searched among all rows."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks"))
    rows = rows.where(usable(F.col("v"))).withColumn("size", F.size("v"))
    summary = rows.groupBy("size").agg(F.count("*").alias("n"), F.sqrt(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).alias("longest"))
    summary = {r["size"]: (-(-r["n"] // SHARD_ROWS), r["longest"]) for r in summary.collect()}
    if not summary:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards = F.element_at(F.create_map(*[F.lit(x) for size, (n, _) in summary.items() for x in (size, n)]), F.col("size"))
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    indexed = rows.withColumn("copy", first).where(F.col("copy") <= k + 1).withColumn("shard", F.pmod(F.xxhash64("v"), shards).cast("int"))
    longest = {size: value for size, (_, value) in summary.items()}

    def build(table: pa.Table) -> pa.Table:
        """Index one shard; a last component makes all vectors equally long, so that nearness is the inner product."""
        ids, points = _pack_block(table["id"].combine_chunks(), table["v"].combine_chunks())
        distinct, member = np.unique(points, axis=0, return_inverse=True)
        rest = np.sqrt(np.maximum(longest[points.shape[1]] ** 2 - (distinct**2).sum(axis=1), 0))
        layers = build_graph(np.column_stack([distinct, rest]).astype(np.float32))
        flat = b"".join(x.tobytes() for _, t in layers for x in (t,))
        nodes = b"".join(x.tobytes() for x, _ in layers)
        order = np.lexsort((ids, member.reshape(-1)))
        return pa.table({
            "size": pa.array([points.shape[1]], pa.int32()), "shard": table["shard"][:1], "points": pa.array([distinct.tobytes()]),
            "nodes": pa.array([nodes]), "links": pa.array([flat]), "layers": pa.array([[len(x) for x, _ in layers]], pa.list_(pa.int32())),
            "ids": pa.array([ids[order].tobytes()]), "copies": pa.array([np.bincount(member.reshape(-1)).tobytes()]),
        })

    graphs = indexed.groupBy("size", "shard").applyInArrow(
        build, "size int, shard int, points binary, nodes binary, links binary, layers array<int>, ids binary, copies binary"
    )
    graphs = stored(graphs, "vector_graphs")

    def block(table: pa.Table) -> pa.Table:
        ids, points = _pack_block(table["id"].combine_chunks(), table["v"].combine_chunks())
        return pa.table({"size": pa.array([points.shape[1]], pa.int32()), "asked": pa.array([ids.tobytes()]), "vectors": pa.array([points.tobytes()])})

    asked = rows.where("asks")
    blocks = F.pmod(F.xxhash64("id"), F.ceil(F.element_at(F.create_map(*[F.lit(x) for s, (n, _) in summary.items() for x in (s, n)]), F.col("size")) * (SHARD_ROWS / BLOCK_ROWS)))
    asked = asked.withColumn("block", blocks).groupBy("size", "block").applyInArrow(block, "size int, asked binary, vectors binary")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), shards.cast("int") - 1)))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                size, ids = row["size"], np.frombuffer(row["ids"], np.int64)
                points, queries = (np.frombuffer(row[x], np.float64).reshape(-1, size) for x in ("points", "vectors"))
                rest = np.sqrt(np.maximum(longest[size] ** 2 - (points**2).sum(axis=1), 0))
                layers, a, b = [], 0, 0
                for depth, n in enumerate(row["layers"]):
                    wide = 2 * LINKS * (2 if depth == len(row["layers"]) - 1 else 1)
                    layers.append((np.frombuffer(row["nodes"], np.int32, n, a), np.frombuffer(row["links"], np.int32, n * wide, b).reshape(n, wide)))
                    a, b = a + 4 * n, b + 4 * n * wide
                asked_ids, copies = np.frombuffer(row["asked"], np.int64), np.frombuffer(row["copies"], np.int64)
                starts = np.cumsum(copies) - copies
                for at in range(0, len(queries), 256):
                    part = queries[at : at + 256]
                    extended = np.column_stack([part, np.zeros(len(part))]).astype(np.float32)
                    found = search_graph(np.column_stack([points, rest]).astype(np.float32), layers, extended)
                    owner, node = np.repeat(np.arange(len(part)), found.shape[1]), found.reshape(-1)
                    owner, node = owner[node >= 0], node[node >= 0]
                    score = np.einsum("ij,ij->i", points[node], part[owner])
                    times = copies[node]
                    member = ids[np.repeat(starts[node] - (np.cumsum(times) - times), times) + np.arange(times.sum())]
                    owner, score = np.repeat(owner, times), np.repeat(score, times)
                    other = member != asked_ids[at + owner]
                    owner, score, member = owner[other], score[other], member[other]
                    order = np.lexsort((member, -score, owner))
                    owner, score, member = owner[order], score[order], member[order]
                    top = np.arange(len(owner)) - np.searchsorted(owner, owner) < k
                    yield pa.RecordBatch.from_arrays([pa.array(asked_ids[at + owner[top]]), pa.array(member[top]), pa.array(score[top])], ["query_id", "vec_id", "score"])

    met = asked.join(graphs, ["size", "shard"]).mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
