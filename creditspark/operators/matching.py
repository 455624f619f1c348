"""Nearest rows by Manhattan distance within groups, exact, without pairing every case with every candidate.

Rows of a group that lie close together are gathered in blocks of bounded size, each with its bounding box. The boxes
alone tell how far the k-th nearest candidate of a block of cases can be at most, and which candidate blocks lie within
that reach; only these are searched row by row. A group of any size is spread over as many blocks as it needs.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.session import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def z_order(columns: Sequence[str], bits: int = 8, reach: float = 4.0) -> Column:
    """A number whose order keeps nearby points together: the bits of all columns, each cut into steps over +-``reach``."""
    steps = [F.greatest(F.lit(0), F.least(F.lit(2**bits - 1), F.floor((F.col(c) + reach) * (2**bits / (2 * reach))))).cast("long") for c in columns]
    return reduce(add, [F.shiftleft(F.shiftright(s, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(steps) + i) for bit in range(bits) for i, s in enumerate(steps)])


def blocks(rows: DataFrame, keys: Sequence[str], features: Sequence[str], block_rows: int) -> DataFrame:
    """Gather rows into blocks: ``keys, block, n``, the box ``low_i, high_i`` of each feature, and the rows as ``members``."""
    ordered = rows.withColumn("_place", z_order(features)).repartitionByRange(*keys, "_place", "id").sortWithinPartitions(*keys, "_place", "id")
    numbered = ordered.withColumn("block", F.floor(F.monotonically_increasing_id() / block_rows))
    box = [f(c).alias(f"{name}_{i}") for i, c in enumerate(features) for name, f in (("low", F.min), ("high", F.max))]
    return numbered.groupBy(*keys, "block").agg(F.count(F.lit(1)).alias("n"), *box, F.collect_list(F.struct("id", *features)).alias("members"))


def _nearest_of_blocks(k: int):
    """For each pair of blocks: the ``k`` nearest members of the second to every case of the first, none beyond ``reach``."""

    def points(rows: pa.ListArray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        ids, *features = rows.flatten().flatten()
        return rows.offsets.to_numpy() - rows.offsets[0].as_py(), ids, np.stack([c.to_numpy(zero_copy_only=False) for c in features])

    def run(batches):
        for batch in batches:
            *keys, reaches, cases, members = batch.columns
            (starts, ids, at), (others, controls, to) = points(cases), points(members)
            by_id = np.empty(len(controls), np.int64)
            by_id[pc.sort_indices(controls).to_numpy()] = np.arange(len(controls))
            for pair, reach in enumerate(reaches.to_numpy()):
                a, b = others[pair], others[pair + 1]
                low, high = to[:, a:b].min(axis=1)[:, None], to[:, a:b].max(axis=1)[:, None]
                mine = at[:, starts[pair] : starts[pair + 1]]
                within = starts[pair] + np.flatnonzero(np.maximum(0.0, np.maximum(low - mine, mine - high)).sum(axis=0) <= reach)
                for first in range(0, len(within), 128):
                    rows = within[first : first + 128]
                    distance = sum(np.abs(y[a:b] - x[rows, None]) for x, y in zip(at, to, strict=True))
                    most = np.minimum(np.partition(distance, k - 1, axis=1)[:, k - 1], reach) if b - a > k else np.full(len(rows), reach)
                    case, other = np.nonzero(distance <= most[:, None])
                    order = np.lexsort((by_id[a + other], distance[case, other], case))
                    case, other = case[order], other[order]
                    best = np.arange(len(case)) - np.searchsorted(case, case) < k
                    case, other = case[best], other[best]
                    group = pa.array(np.full(len(case), pair))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows[case])), *(c.take(group) for c in keys), pa.array(distance[case, other]), controls.take(pa.array(a + other))],
                        ["id", *batch.schema.names[: len(keys)], "distance", "control_id"],
                    )

    return run


def nearest_rows(cases: DataFrame, candidates: DataFrame, keys: Sequence[str], features: Sequence[str], k: int = 5, block_rows: int = 2048) -> DataFrame:
    """The ``k`` nearest candidates of every case in its group: ``keys, id, rank, control_id, distance``.

    Null keys match each other. Ties go to the smaller ``control_id``; a case with fewer candidates gets them all, one
    without any gives no rows. Rows with a null or NaN feature take no part. ``id`` must be unique within a group of cases.
    """
    keys, features = list(keys), list(features)
    whole = reduce(Column.__and__, [F.col(c).isNotNull() & ~F.isnan(c) for c in features])
    cases, candidates = (df.select("id", *keys, *[F.col(c).cast("double").alias(c) for c in features]).where(whole) for df in (cases, candidates))
    # Of candidates at the same point, only the k smallest ids can be among anyone's k nearest.
    twins = Window.partitionBy(*keys, *features).orderBy("id")
    candidates = candidates.withColumn("_twin", F.row_number().over(twins)).where(F.col("_twin") <= k).drop("_twin")
    left, right = stored(blocks(cases, keys, features, block_rows), "case_blocks"), stored(blocks(candidates, keys, features, block_rows), "candidate_blocks")

    sides = range(len(features))
    a, b = left.drop("members").alias("a"), right.drop("members").alias("b")
    same = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in keys])
    least = reduce(add, [F.greatest(F.lit(0.0), F.col(f"b.low_{i}") - F.col(f"a.high_{i}"), F.col(f"a.low_{i}") - F.col(f"b.high_{i}")) for i in sides])
    most = reduce(add, [F.greatest(F.col(f"b.high_{i}") - F.col(f"a.low_{i}"), F.col(f"a.high_{i}") - F.col(f"b.low_{i}")) for i in sides])
    pairs = a.join(b, same).select(F.col("a.block").alias("case_block"), *[F.col(f"a.{c}").alias(c) for c in keys], F.col("b.block").alias("block"),
                                   least.alias("least"), F.when(F.col("b.n") >= k, most).alias("most"))
    reach = F.coalesce(F.min("most").over(Window.partitionBy("case_block", *keys)), F.lit(float("inf")))
    near = pairs.withColumn("reach", reach * (1 + 1e-9)).where(F.col("least") <= F.col("reach")).drop("least", "most")

    for side, name in ((left, "case_block"), (right, "block")):
        with_rows = side.select(F.col("block").alias(name), *keys, F.col("members").alias(f"{name}_rows"))
        same = reduce(Column.__and__, [F.col(f"n.{name}") == F.col(f"m.{name}"), *[F.col(f"n.{c}").eqNullSafe(F.col(f"m.{c}")) for c in keys]])
        near = near.alias("n").join(with_rows.alias("m"), same).select("n.*", f"m.{name}_rows")
    schema = T.StructType([*(cases.schema[c] for c in ["id", *keys]), T.StructField("distance", T.DoubleType()), T.StructField("control_id", candidates.schema["id"].dataType)])
    found = near.select(*keys, "reach", "case_block_rows", "block_rows").mapInArrow(_nearest_of_blocks(k), schema)
    order = Window.partitionBy("id", *keys).orderBy("distance", "control_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(*keys, "id", "rank", "control_id", "distance")
