"""Product-limit curves with competing events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_product(factor: Column, over) -> Column:
    """Product of non-negative factors over a window frame; 1 for an empty frame."""
    zero = F.coalesce(F.max(F.when(factor <= 0, 1).otherwise(0)).over(over), F.lit(0))
    logs = F.coalesce(F.sum(F.when(factor > 0, F.log(factor))).over(over), F.lit(0.0))
    return F.when(zero == 1, 0.0).otherwise(F.exp(logs))


def cumulative_incidence(counts: DataFrame, by: list[str], age: str) -> DataFrame:
    """Cumulative share of defaults and of payoffs, and the share that survives, by age.

    ``counts`` has a row per group and age with ``at_risk``, ``defaults`` and ``payoffs``. Members count from the age they are
    first observed at until the last, so late entry and open ends do not bias the curves. Missing ages are skipped.
    A window partition holds one row for each age of a group.
    """
    ages = Window.partitionBy(*by).orderBy(age)
    so_far = ages.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    default_rate, payoff_rate = F.col("defaults") / F.col("at_risk"), F.col("payoffs") / F.col("at_risk")
    staying = (F.col("at_risk") - F.col("defaults") - F.col("payoffs")) / F.col("at_risk")
    alive = counts.withColumn("alive", running_product(staying, ages.rowsBetween(Window.unboundedPreceding, -1)))
    return alive.withColumns(
        {
            "cumulative_default": F.sum(F.col("alive") * default_rate).over(so_far),
            "cumulative_payoff": F.sum(F.col("alive") * payoff_rate).over(so_far),
            "surviving": F.col("alive") * staying,
        }
    ).drop("alive")
