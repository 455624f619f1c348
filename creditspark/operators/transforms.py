"""Fitted column transforms: learn small parameters on one frame, apply them to any frame.

Fitting runs one aggregate and keeps only a handful of numbers; applying is a
projection (no join, no shuffle). Parameters can be written as a table so a
later job scores new data with the same scaling.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.functions.columns import safe_div
from creditspark.operators.ranks import exact_quantiles


@dataclass
class Standardizer:
    """``(x - mean) / population deviation`` per column; a zero deviation scales by 1."""

    columns: list[str]
    means: dict[str, float | None]
    scales: dict[str, float]
    prefix: str = "z_"

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], prefix: str = "z_") -> Standardizer:
        cols = list(columns)
        stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = {c: stats[f"m{i}"] for i, c in enumerate(cols)}
        scales = {c: (stats[f"s{i}"] if stats[f"s{i}"] not in (None, 0.0) else 1.0) for i, c in enumerate(cols)}
        return cls(cols, means, scales, prefix)

    def column(self, c: str) -> Column:
        m = self.means[c]
        if m is None:
            return F.lit(None).cast("double")
        return (F.col(c).cast("double") - F.lit(m)) / F.lit(self.scales[c])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f"{self.prefix}{c}": self.column(c) for c in self.columns})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(c, self.means[c], self.scales[c]) for c in self.columns]
        return spark.createDataFrame(rows, "column_name string, mean double, scale double")

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, prefix: str = "z_") -> Standardizer:
        rows = spark.read.parquet(path).collect()
        return cls([r.column_name for r in rows], {r.column_name: r.mean for r in rows}, {r.column_name: r.scale for r in rows}, prefix)


@dataclass
class Levels:
    """Sorted category levels fitted on training rows; the first is the baseline."""

    column: str
    levels: list[str]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Levels:
        vals = df.select(column).where(F.col(column).isNotNull()).distinct().collect()
        return cls(column, sorted(r[0] for r in vals))

    def dummies(self) -> Column:
        """0/1 per non-baseline level; baseline, NULL and unseen levels give all zeros."""
        x = F.col(self.column)
        return F.array(*[F.when(x == F.lit(v), F.lit(1)).otherwise(F.lit(0)) for v in self.levels[1:]]).cast("array<int>")

    def dummy_columns(self, prefix: str | None = None) -> dict[str, Column]:
        x = F.col(self.column)
        p = prefix if prefix is not None else f"{self.column}_"
        return {f"{p}{v}": F.when(x == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in self.levels[1:]}

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(i, v) for i, v in enumerate(self.levels)], "position int, level string").coalesce(1).write.mode("errorifexists").parquet(path)


def one_row(df: DataFrame) -> DataFrame:
    return df.withColumn("__one", F.lit(0))


def attach(df: DataFrame, row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast equi-join on a constant)."""
    return one_row(df).join(F.broadcast(one_row(row)), "__one").drop("__one")


def quantile_row(df: DataFrame, column: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row with the exact interpolated quantiles of ``column`` named ``names``."""
    q = exact_quantiles(df, [], column, probs)
    return q.agg(*[F.max(F.when(F.col("prob") == float(p), F.col("quantile"))).alias(n) for p, n in zip(probs, names)])


def winsorize(df: DataFrame, column: str, lo: float = 0.01, hi: float = 0.99, out: str | None = None) -> DataFrame:
    """Cap ``column`` at its ``lo`` and ``hi`` quantiles; flag values outside them as ``trimmed``."""
    limits = quantile_row(df, column, [lo, hi], ["__lo", "__hi"])
    x = F.col(column)
    capped = F.when(x.isNull(), x).when(x <= F.col("__lo"), F.col("__lo")).when(x >= F.col("__hi"), F.col("__hi")).otherwise(x)
    trimmed = F.coalesce((x < F.col("__lo")) | (x > F.col("__hi")), F.lit(False))
    return attach(df, limits).withColumn(out or f"{column}_w", capped).withColumn("trimmed", trimmed).drop("__lo", "__hi")


def spline_relative(x: Column, knot: float) -> Column:
    return F.when(x > knot, x - F.lit(knot)).otherwise(F.lit(0.0))


def spline_absolute(x: Column, knot: float) -> Column:
    return F.when(x > knot, x).otherwise(F.lit(float(knot)))


def minmax_scale(df: DataFrame, column: str, out: str, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    stats = df.agg(F.min(column).alias("__mn"), F.max(column).alias("__mx"))
    span = F.col("__mx") - F.col("__mn")
    scaled = F.when(span == 0, F.lit(float(lo))).otherwise(F.lit(float(lo)) + (F.col(column) - F.col("__mn")) / span * (hi - lo))
    return attach(df, stats).withColumn(out, scaled).drop("__mn", "__mx")


def params_json(obj) -> str:
    return json.dumps(asdict(obj), sort_keys=True)


__all__ = ["Standardizer", "Levels", "attach", "quantile_row", "winsorize", "spline_relative", "spline_absolute", "minmax_scale", "safe_div"]
