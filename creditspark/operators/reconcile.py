"""Compares two versions of a keyed table row by row and names the columns that differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str], names: tuple[str, str]) -> DataFrame:
    """One row per key of either side, with ``status`` and ``changed_columns``.

    ``status`` is equal, changed, or ``<name>_only`` for a key that one side lacks. Two nulls are equal, a null and a
    value are not. ``left`` and ``right`` hold the two rows as structs (null where absent). Keys must be unique on each
    side and never null. If both sides were grouped by the keys, the join needs no further shuffle.
    """
    sides = [df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias(side)) for df, side in ((left, "left"), (right, "right"))]
    both = sides[0].join(sides[1], keys, "full_outer")
    differs = [F.when(~F.col(f"left.{c}").eqNullSafe(F.col(f"right.{c}")), F.lit(c)) for c in columns]
    matched = F.col("left").isNotNull() & F.col("right").isNotNull()
    changed = F.when(matched, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    status = (
        F.when(F.col("right").isNull(), f"{names[0]}_only")
        .when(F.col("left").isNull(), f"{names[1]}_only")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("equal")
    )
    return both.withColumn("changed_columns", changed).withColumn("status", status)
