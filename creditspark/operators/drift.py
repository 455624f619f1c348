"""Drift of features between a reference set of rows and later periods: the population stability index.

The reference is kept as a small table of bins, so that a later period is judged against the same bins and shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditspark.operators.ranks import count_below, unpivot_values
from creditspark.operators.woe import bin_edges

LEAST_SHARE = 1e-4


def _binned(long: DataFrame, edges: DataFrame, by: list[str]) -> DataFrame:
    """Rows and sums per feature, bin and ``by``; values beyond the outer edges fall in the first or last bin."""
    inner = F.expr("slice(edges, 2, greatest(size(edges) - 2, 0))")
    placed = long.join(F.broadcast(edges), "variable").withColumn("bin", count_below(inner, F.col("value")).cast("int"))
    return placed.groupBy(*by, "variable", "bin").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))


def reference_bins(rows: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """``variable, edges, mean, deviation, shares``: quantile bins of each feature and the share of rows in each bin."""
    long = unpivot_values(rows, [], list(features), name="variable").where(F.col("value").isNotNull())
    edges = bin_edges(long, dict.fromkeys(features, bins))
    counts = _binned(long, edges, []).groupBy("variable").agg(F.sum("n").alias("rows"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    spread = long.groupBy("variable").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
    every = F.sequence(F.lit(0), F.greatest(F.size("edges") - 2, F.lit(0)))
    shares = F.transform(every, lambda b: F.coalesce(F.try_element_at("counts", b), F.lit(0)) / F.col("rows"))
    return edges.join(counts, "variable").join(spread, "variable").select("variable", "edges", "mean", "deviation", shares.alias("shares"))


def drift(rows: DataFrame, reference: DataFrame, features: Sequence[str], period: str = "time") -> DataFrame:
    """``period, feature, n, psi, mean_shift`` for every period and feature of ``rows`` against stored reference bins.

    Shares below 0.0001 count as 0.0001. Without a reference for a feature, both measures are null; a feature that is
    constant in the reference has no ``mean_shift``.
    """
    long = unpivot_values(rows, [period], list(features), name="variable").where(F.col("value").isNotNull())
    known = rows.sparkSession.createDataFrame([(f,) for f in features], "variable string").join(reference, "variable", "left")
    edges = known.select("variable", F.coalesce("edges", F.array().cast("array<double>")).alias("edges"))
    found = _binned(long, edges, [period]).groupBy(period, "variable").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts"))
    held = F.transform("shares", lambda e, b: F.struct(
        F.greatest(e, F.lit(LEAST_SHARE)).alias("e"), F.greatest(F.coalesce(F.try_element_at("counts", b), F.lit(0)) / F.col("n"), F.lit(LEAST_SHARE)).alias("a")))
    psi = F.aggregate(held, F.lit(0.0), lambda total, s: total + (s["a"] - s["e"]) * F.log(s["a"] / s["e"]))
    shift = F.when(F.col("deviation") > 0, (F.col("total") / F.col("n") - F.col("mean")) / F.col("deviation"))
    return found.join(F.broadcast(known.drop("edges")), "variable").select(period, F.col("variable").alias("feature"), "n", psi.alias("psi"), shift.alias("mean_shift"))
