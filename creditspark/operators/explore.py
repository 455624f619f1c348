"""Profiling and descriptive statistics over a panel, each one aggregate pass.

Wide statistics are computed in long format (one row per column and value),
so many columns share a single scan and a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.functions.columns import null_double, safe_div
from creditspark.operators.ranks import exact_quantiles, unpivot_values


def profile(df: DataFrame) -> DataFrame:
    """Per column: its Spark SQL type, the row count and the non-null count."""
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"__nn{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("spark_type"),
                 F.col(f"__nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        "e.column_name", "e.spark_type", "rows", "e.non_null"
    )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.DoubleType, T.LongType, T.FloatType, T.ShortType)) and f.name not in exclude]


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample deviation, min, exact interpolated quartiles and max per column.

    Columns with no non-null value get a row of NULLs and ``n = 0``.
    """
    long = unpivot_values(df, [], columns).where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    quart = q.groupBy("column_name").agg(
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("p25"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("p75"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min", "p25", "median", "p75", "max",
    )


def frequency(df: DataFrame, column: str, value_type: str = "int") -> DataFrame:
    """One-way counts and shares per value, plus a total row (``is_total``).

    The grouped table holds one row per distinct value, so the total and the
    shares come from that small table, not from a second scan.
    """
    per = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    rows = per.select(F.col(column).cast(value_type).alias(column), F.lit(False).alias("is_total"), "rows")
    tot = per.agg(F.sum("rows").alias("rows")).select(
        F.lit(None).cast(value_type).alias(column), F.lit(True).alias("is_total"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
    both = rows.unionByName(tot)
    grand = F.max(F.when(F.col("is_total"), F.col("rows"))).over(Window.partitionBy(F.lit(0)))
    return both.withColumn("share", safe_div(F.col("rows"), grand))


def crosstab_status(df: DataFrame, row: str, status: str = "status_time") -> DataFrame:
    """Counts of status 0/1/2 per ``row`` value with a column-sum total row."""
    s = F.col(status)
    per = df.groupBy(row).agg(
        F.count_if(s == 0).alias("active"), F.count_if(s == 1).alias("defaults"),
        F.count_if(s == 2).alias("payoffs"), F.count(F.lit(1)).alias("total"),
    )
    body = per.select(F.col(row), F.lit(False).alias("is_total"), "active", "defaults", "payoffs", "total")
    tot = per.agg(*[F.sum(c).alias(c) for c in ("active", "defaults", "payoffs", "total")]).select(
        F.lit(None).cast("string").alias(row), F.lit(True).alias("is_total"), "active", "defaults", "payoffs", "total"
    )
    return body.unionByName(tot).select(
        row, "is_total", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("active", "defaults", "payoffs", "total")]
    )


def group_means(df: DataFrame, by: str, columns: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Row count and the mean of each column per group (NULL when a group has no values)."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(f"{prefix}{c}") for c in columns])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlations of every ordered pair on pairwise-complete rows, in one pass.

    ``n`` counts rows where both are non-null; ``corr`` is NULL when ``n < 2``
    or either column is constant on those rows.
    """
    cols = list(columns)
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            k = f"{i}_{cols.index(b)}"
            aggs += [F.count_if(both).alias(f"n_{k}"), F.covar_pop(xa, xb).alias(f"c_{k}"),
                     F.var_pop(xa).alias(f"va_{k}"), F.var_pop(xb).alias(f"vb_{k}")]
            pairs.append((a, b, k))
    stats = df.agg(*aggs)
    entries = []
    for a, b, k in pairs:
        denom = F.sqrt(F.col(f"va_{k}") * F.col(f"vb_{k}"))
        r = F.when((F.col(f"n_{k}") >= 2) & (F.col(f"va_{k}") > 0) & (F.col(f"vb_{k}") > 0),
                   F.least(F.greatest(F.try_divide(F.col(f"c_{k}"), denom), F.lit(-1.0)), F.lit(1.0))).otherwise(null_double())
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0)).otherwise(null_double())
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n_{k}").cast("long").alias("n"), r.alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"n_{k}").cast("long").alias("n"), r.alias("corr")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def null_nan_counts(df: DataFrame) -> DataFrame:
    """Per column: NULL count and NaN count (NaN only exists in float columns)."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"__null{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"__nan{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"__nan{i}"))
    stats = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"__null{i}").cast("long").alias("nulls"),
                        F.col(f"__nan{i}").cast("long").alias("nans")) for i, f in enumerate(df.schema.fields)]
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
