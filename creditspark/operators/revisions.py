"""What was known at the end of each quarter about records that are later restated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EXACT = "decimal(38,9)"  # sums of differences must cancel to the last digit


def quarter_end(moment: Column) -> Column:
    """Last day of the calendar quarter (UTC) of a timestamp."""
    utc = F.to_utc_timestamp(moment, F.current_timezone())
    return F.last_day(F.add_months(F.trunc(utc, "quarter"), 2))


def totals_as_known(records: DataFrame, keys: list[str], group: str, order: list[str], amounts: dict[str, Column]) -> DataFrame:
    """Totals per ``group`` as known at every quarter end with a delivery for it: ``group, known_at`` and each amount.

    The first column of ``order`` is the time of delivery. A record counts from its own quarter end until that of the
    next record of its key. So it adds its amounts at the one and takes them off at the other, and a running sum of these
    differences gives every past state. The panel is read once, whatever the number of quarters, and repeated
    records cancel out.
    """
    versions = Window.partitionBy(*keys).orderBy(*order)
    known = quarter_end(F.col(order[0]))
    rows = records.select(*dict.fromkeys([*keys, group, *order]), *(F.coalesce(a.cast(EXACT), F.lit(0).cast(EXACT)).alias(n) for n, a in amounts.items()))
    rows = rows.withColumns({"known_at": known, "replaced_at": F.lead(known).over(versions)})
    signs = F.array(F.struct(F.col("known_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")))
    steps = rows.select(group, *amounts, F.explode(signs).alias("step")).where("step.at is not null")
    steps = steps.groupBy(group, F.col("step.at").alias("known_at")).agg(*(F.sum(F.when(F.col("step.sign") > 0, F.col(n)).otherwise(-F.col(n))).alias(n) for n in amounts))
    past = Window.partitionBy(group).orderBy("known_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row for each quarter
    return steps.select(group, "known_at", *(F.sum(n).over(past).alias(n) for n in amounts))
