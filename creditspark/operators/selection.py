"""Univariate feature screening against a binary target: pooled t-test and one-way ANOVA.

Both come from the same per-class moments (count, mean, sample variance),
computed for every feature in one long-format aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditspark.functions import distributions as D
from creditspark.operators.ranks import unpivot_values


def class_moments(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Per feature: n, mean and sample variance within target classes 0 and 1."""
    long = unpivot_values(df, [target], features, name="feature")
    d = F.col(target)
    aggs = []
    for k in (0, 1):
        v = F.when(d == k, F.col("value"))
        aggs += [F.count(v).alias(f"n{k}"), F.avg(v).alias(f"mean{k}"), F.var_samp(v).alias(f"var{k}")]
    return long.groupBy("feature").agg(*aggs)


def means_test(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Absolute pooled-variance two-sample t and its two-sided p per feature, ranked by t."""
    m = class_moments(df, target, features)
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    dof = n0 + n1 - 2
    pooled = ((n0 - 1) * F.coalesce("var0", F.lit(0.0)) + (n1 - 1) * F.coalesce("var1", F.lit(0.0))) / dof
    ok = (n0 > 0) & (n1 > 0) & (dof > 0) & (pooled > 0)
    t = F.when(ok, F.abs(F.col("mean1") - F.col("mean0")) / F.sqrt(pooled * (1 / n0 + 1 / n1)))
    out = m.select("feature", "mean0", "mean1", t.alias("t_stat"), dof.alias("__dof"))
    out = out.withColumn("p_value", D.student_t_two_sided_col(F.col("t_stat"), F.col("__dof")))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("t_stat").desc_nulls_last(), F.col("feature").asc())
    return out.select("feature", "mean0", "mean1", "t_stat", "p_value", F.row_number().over(w).cast("int").alias("rank"))


def anova_f(df: DataFrame, target: str, features: Sequence[str], k: int = 5) -> DataFrame:
    """One-way ANOVA F across the two classes, its p under F(1, n - 2), and the top-k selection.

    Ties in F go to the feature listed earlier; a NULL F is never selected.
    """
    m = class_moments(df, target, features)
    n0, n1 = F.col("n0").cast("double"), F.col("n1").cast("double")
    n = n0 + n1
    grand = (n0 * F.col("mean0") + n1 * F.col("mean1")) / n
    between = n0 * (F.col("mean0") - grand) ** 2 + n1 * (F.col("mean1") - grand) ** 2
    within = ((n0 - 1) * F.coalesce("var0", F.lit(0.0)) + (n1 - 1) * F.coalesce("var1", F.lit(0.0))) / (n - 2)
    f = F.when((n0 > 0) & (n1 > 0) & (n > 2) & (within > 0), between / within)
    order = F.array_position(F.array(*[F.lit(c) for c in features]), F.col("feature"))
    out = m.select("feature", f.alias("f_stat"), (n - 2).alias("__d2"), order.alias("__order"))
    out = out.withColumn("p_value", D.f_upper_col(F.col("f_stat"), F.lit(1.0), F.col("__d2")))
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("f_stat").desc_nulls_last(), F.col("__order").asc())
    ranked = out.withColumn("__r", F.row_number().over(w))
    return ranked.select("feature", "f_stat", "p_value", (F.col("f_stat").isNotNull() & (F.col("__r") <= k)).alias("selected"))
