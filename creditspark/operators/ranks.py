"""Ranks, running totals and exact quantiles without a single-task global sort.

A window ``sum(...) over (partition by g order by v)`` sends every row of ``g``
to one task. Here the order column is first cut into range buckets whose edges
come from ``percentile_approx`` over the distinct values; a running sum is then
taken inside each ``(g, bucket)`` window partition and shifted by the totals of
all lower buckets, which come from a table of at most ``groups x buckets``
rows. Ties are collapsed by an aggregate first, so each distinct value is one
row and the running total at a value includes all of its ties.

Bucket lookup is a binary search written as a chain of ``CASE WHEN`` columns
(one per level), so it stays inside whole-stage codegen and costs ``levels``
comparisons per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LEVELS = 8  # 2**8 = 256 range buckets per group
_ONE = "__one"
_K = "__k"


def bucket_index(df: DataFrame, value: str, edges: str, out: str, levels: int) -> DataFrame:
    """Add ``out`` = number of elements of the sorted array ``edges`` that are < ``value``.

    ``edges`` must hold exactly ``2**levels - 1`` ascending values (NULLs last
    count as +infinity).
    """
    df = df.withColumn(out, F.lit(0))
    for lvl in reversed(range(levels)):
        step = 1 << lvl
        probe = F.element_at(F.col(edges), F.col(out) + step)
        df = df.withColumn(out, F.when(probe < F.col(value), F.col(out) + step).otherwise(F.col(out)))
    return df


def _with_key(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_K, F.lit(0)), [_K]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weights: Sequence[str],
    levels: int = DEFAULT_LEVELS,
    accuracy: int = 10000,
) -> DataFrame:
    """Per ``keys`` and distinct ``value``: summed weights and inclusive running sums.

    Returns columns ``keys, value, w, cum_w, total_w`` for each weight ``w``
    (``cum_w`` sums ``w`` over all values <= this one), plus ``bucket`` and,
    when ``keys`` is empty, none of the helper key. ``value`` must be non-null.
    """
    weights = list(weights)
    src, gkeys = _with_key(df, keys)
    distinct = src.groupBy(*gkeys, value).agg(*[F.sum(w).alias(w) for w in weights])
    n_edges = (1 << levels) - 1
    probs = [j / (n_edges + 1) for j in range(1, n_edges + 1)]
    edges = distinct.groupBy(*gkeys).agg(F.percentile_approx(value, probs, accuracy).alias("__edges"))
    tagged = bucket_index(distinct.join(edges, gkeys), value, "__edges", "bucket", levels).drop("__edges")
    per_bucket = tagged.groupBy(*gkeys, "bucket").agg(*[F.sum(w).alias(f"__b_{w}") for w in weights])
    wb = Window.partitionBy(*gkeys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wall = Window.partitionBy(*gkeys)
    offsets = per_bucket.select(
        *gkeys,
        "bucket",
        *[(F.sum(f"__b_{w}").over(wb) - F.col(f"__b_{w}")).alias(f"__off_{w}") for w in weights],
        *[F.sum(f"__b_{w}").over(wall).alias(f"total_{w}") for w in weights],
    )
    wv = Window.partitionBy(*gkeys, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(offsets, gkeys + ["bucket"]).select(
        *gkeys,
        value,
        "bucket",
        *weights,
        *[(F.col(f"__off_{w}") + F.sum(w).over(wv)).alias(f"cum_{w}") for w in weights],
        *[F.col(f"total_{w}") for w in weights],
    )
    return out if keys else out.drop(_K)


def value_at_ranks(df: DataFrame, keys: Sequence[str], value: str, targets: DataFrame, rank: str, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Look up the value at 0-based ``rank`` (ascending, ties repeated) for each target row.

    ``targets`` holds ``keys`` and the integer column ``rank``; the result adds
    ``value`` to every target row whose rank exists.
    """
    src = df.select(*keys, value).where(F.col(value).isNotNull()).withColumn(_ONE, F.lit(1))
    rt = running_totals(src, keys, value, [_ONE], levels)
    src_keys = list(keys) if keys else []
    # Bucket ranges are small (groups x buckets): find each target's bucket there first.
    buckets = rt.groupBy(*src_keys, "bucket").agg(
        F.min(F.col(f"cum_{_ONE}") - F.col(_ONE)).alias("__lo"), F.max(f"cum_{_ONE}").alias("__hi")
    )
    tb, tkeys = _with_key(targets, src_keys)
    bb, _ = _with_key(buckets, src_keys)
    located = tb.join(bb, tkeys).where((F.col(rank) >= F.col("__lo")) & (F.col(rank) < F.col("__hi"))).drop("__lo", "__hi")
    rtk, _ = _with_key(rt, src_keys)
    hit = located.join(rtk.select(*tkeys, "bucket", value, f"cum_{_ONE}", _ONE), tkeys + ["bucket"]).where(
        (F.col(rank) >= F.col(f"cum_{_ONE}") - F.col(_ONE)) & (F.col(rank) < F.col(f"cum_{_ONE}"))
    )
    out = hit.drop("bucket", f"cum_{_ONE}", _ONE)
    return out if src_keys else out.drop(_K)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For ``n`` non-null values sorted ascending, quantile ``q`` is the value at
    0-based position ``q (n - 1)``, interpolated between its two neighbours.
    Returns ``keys, prob, n, quantile`` for every group with ``n > 0``.
    """
    clean = df.select(*keys, value).where(F.col(value).isNotNull())
    counts = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) if keys else clean.agg(F.count(F.lit(1)).alias("n"))
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    pos = F.col("prob") * (F.col("n") - 1)
    targets = (
        counts.select(*keys, "n", F.explode(probs_arr).alias("prob"))
        .withColumn("__pos", pos)
        .withColumn("__lo", F.floor("__pos").cast("long"))
        .withColumn("__hi", F.least(F.col("__lo") + 1, F.col("n") - 1))
    )
    lo = targets.select(*keys, "prob", F.col("__lo").alias("__r")).withColumn("__side", F.lit(0))
    hi = targets.select(*keys, "prob", F.col("__hi").alias("__r")).withColumn("__side", F.lit(1))
    looked = value_at_ranks(clean, keys, value, lo.unionByName(hi), "__r", levels)
    pairs = looked.groupBy(*keys, "prob").agg(
        F.max(F.when(F.col("__side") == 0, F.col(value))).alias("__vlo"),
        F.max(F.when(F.col("__side") == 1, F.col(value))).alias("__vhi"),
    )
    res = targets.join(pairs, list(keys) + ["prob"])
    frac = F.col("__pos") - F.col("__lo")
    q = F.when(frac == 0, F.col("__vlo")).otherwise(F.col("__vlo") + frac * (F.col("__vhi") - F.col("__vlo")))
    return res.select(*keys, "prob", "n", q.alias("quantile"))


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], rel_error: float = 0.0001) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch), rank error about ``rel_error * n``.

    Each returned value is an actual data value; the sketch merges map-side.
    """
    accuracy = int(math.ceil(1.0 / rel_error))
    clean = df.select(*keys, value).where(F.col(value).isNotNull())
    agg = [F.percentile_approx(value, list(probs), accuracy).alias("__q"), F.count(F.lit(1)).alias("n")]
    res = clean.groupBy(*keys).agg(*agg) if keys else clean.agg(*agg)
    idx = F.posexplode("__q").alias("__i", "quantile")
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    return res.select(*keys, "n", idx).select(*keys, F.element_at(probs_arr, F.col("__i") + 1).alias("prob"), "n", "quantile")


def unpivot_values(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long format ``(id_cols..., name, value)`` with every listed column cast to double."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]
    return df.select(*id_cols, F.explode(F.array(*pairs)).alias("__p")).select(*id_cols, f"__p.{name}", f"__p.{value}")


def count_below(edges: Column, x: Column) -> Column:
    """Number of elements of a short array ``edges`` strictly below ``x``."""
    return F.size(F.filter(edges, lambda e: e < x))


def count_at_or_below(edges: Column, x: Column) -> Column:
    """Number of elements of a short array ``edges`` that are <= ``x``."""
    return F.size(F.filter(edges, lambda e: e <= x))
