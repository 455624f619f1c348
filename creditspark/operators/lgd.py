"""Loss-given-default preparation: resolution-bias imputation for open workouts.

Closed workouts (known resolution time) give, for each minimum workout
duration ``k``, the mean loss of workouts that took at least ``k`` periods.
An open workout that defaulted at ``t`` can still run ``horizon - t`` more
periods, so it receives the mean loss of closed workouts at least that long.
The lookup has one row per duration (at most ``cap + 1``), so the per-loan
step is a broadcast equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 61  # one period past the last observed quarter
DURATION_CAP = 20


def duration_lookup(closed: DataFrame, cap: int = DURATION_CAP) -> DataFrame:
    """``k, m`` for k = 0..cap: mean loss of closed workouts with duration >= min(k, K)."""
    per = closed.groupBy("duration").agg(F.sum("lgd_time").alias("__s"), F.count("lgd_time").alias("__c"))
    top = per.agg(F.max("duration").alias("__K"))
    spark = closed.sparkSession
    ks = spark.range(0, cap + 1).select(F.col("id").cast("int").alias("k"))
    ks = ks.withColumn("__one", F.lit(0)).join(F.broadcast(top.withColumn("__one", F.lit(0))), "__one").drop("__one")
    ks = ks.withColumn("__from", F.least(F.col("k"), F.col("__K")))
    # Both sides hold at most cap + 1 rows (one per duration), so this range join is tiny.
    pairs = ks.join(F.broadcast(per), per["duration"] >= ks["__from"], "left")
    return pairs.groupBy("k").agg(F.try_divide(F.sum("__s"), F.sum("__c").cast("double")).alias("m"))


def resolution_bias(defaults: DataFrame, horizon: int = HORIZON, cap: int = DURATION_CAP) -> DataFrame:
    """Impute ``lgd_time`` of open workouts; keep closed ones. Adds ``duration`` and ``imputed``."""
    closed = defaults.where(F.col("res_time").isNotNull()).withColumn("duration", F.least(F.col("res_time") - F.col("time"), F.lit(cap)))
    lookup = duration_lookup(closed, cap)
    opened = defaults.where(F.col("res_time").isNull()).withColumn("k", F.least(F.lit(horizon) - F.col("time"), F.lit(cap)))
    opened = opened.join(F.broadcast(lookup), "k", "left").withColumn("lgd_time", F.col("m")).withColumn(
        "duration", F.lit(None).cast("int")).withColumn("imputed", F.lit(True)).drop("k", "m")
    closed = closed.withColumn("imputed", F.lit(False))
    return closed.unionByName(opened)


def clip_unit_interval(c, lo: float = 0.0001, hi: float = 0.9999):
    """Loss rates at or below 0 become ``lo`` and at or above 1 become ``hi``; NULL stays NULL."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull(), x).when(x <= 0, F.lit(lo)).when(x >= 1, F.lit(hi)).otherwise(x)
