"""The current loan panel: one row per loan and period from delivered records.

Delivered records repeat (the same ``record_no`` more than once) and restate
earlier periods (a later record for the same ``(id, time)``). The current panel
keeps, per ``(id, time)``, the record with the latest ``delivered_at`` and, on
ties, the larger ``record_no``.

The pick is a hash aggregate of ``max(struct(delivered_at, record_no, ...))``:
it combines map-side, so each task ships at most one record per key and no
global sort or window is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.sources.tables import DOUBLE_COLUMNS, PANEL_COLUMNS, clean_state, nan_to_null, read_table

CURRENT_COLUMNS = PANEL_COLUMNS + ["delivered_at", "record_no"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """Keep one row per ``keys``: the one with the largest ``order`` tuple.

    ``max`` over a struct compares field by field, so ``order`` fields come
    first and the remaining ``columns`` ride along. Partial aggregation keeps
    the shuffle at one row per key and task.
    """
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("__latest")
    out = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__latest.{c}").alias(c) for c in order + rest])


def current_panel(loan_quarters: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Resolve redeliveries and restatements; clean NaN and state codes.

    No row is dropped for nulls and no value is clipped. With ``columns`` only
    those (plus the key and ordering columns) are carried, so the Parquet scan
    reads just them: records sharing ``(delivered_at, record_no)`` are copies,
    so the picked values do not depend on the other columns.
    """
    wanted = CURRENT_COLUMNS if columns is None else [c for c in CURRENT_COLUMNS if c in set(columns) | {"id", "time", "delivered_at", "record_no"}]
    picked = latest_per_key(loan_quarters.select(*wanted), ["id", "time"], ["delivered_at", "record_no"], wanted)
    doubles = [c for c in DOUBLE_COLUMNS if c in wanted]
    cleaned = nan_to_null(picked, doubles)
    if "state_orig_time" in wanted:
        cleaned = cleaned.withColumn("state_orig_time", clean_state(F.col("state_orig_time")))
    return cleaned.select(*wanted)


def panel_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current loan panel built from ``loan_quarters``."""
    return current_panel(read_table(spark, data_dir, "loan_quarters"))


def write_current_panel(panel: DataFrame, path: str) -> DataFrame:
    """Store the current panel as a Parquet table partitioned by period; return the stored table.

    A range repartition on ``(time, id)`` first gives each task one or two
    period folders, so the table gets about one file per task instead of one
    per task and period.
    """
    panel.repartitionByRange("time", "id").write.mode("errorifexists").partitionBy("time").parquet(path)
    return panel.sparkSession.read.parquet(path).select(*CURRENT_COLUMNS)


# DuckDB statement of the same rule, used in tests as an independent check.
PANEL_CURRENT_SQL = """
with ranked as (
  select *, row_number() over (partition by id, time order by delivered_at desc, record_no desc) as rn
  from loan_quarters
)
select id, time, orig_time, first_time, mat_time, res_time,
  case when isnan(balance_time) then null else balance_time end as balance_time,
  case when isnan(LTV_time) then null else LTV_time end as LTV_time,
  case when isnan(interest_rate_time) then null else interest_rate_time end as interest_rate_time,
  case when isnan(rate_time) then null else rate_time end as rate_time,
  case when isnan(hpi_time) then null else hpi_time end as hpi_time,
  case when isnan(gdp_time) then null else gdp_time end as gdp_time,
  case when isnan(uer_time) then null else uer_time end as uer_time,
  REtype_CO_orig_time, REtype_PU_orig_time, REtype_SF_orig_time, investor_orig_time,
  case when isnan(balance_orig_time) then null else balance_orig_time end as balance_orig_time,
  case when isnan(FICO_orig_time) then null else FICO_orig_time end as FICO_orig_time,
  case when isnan(LTV_orig_time) then null else LTV_orig_time end as LTV_orig_time,
  case when isnan(Interest_Rate_orig_time) then null else Interest_Rate_orig_time end as Interest_Rate_orig_time,
  nullif(upper(trim(state_orig_time)), '') as state_orig_time,
  case when isnan(hpi_orig_time) then null else hpi_orig_time end as hpi_orig_time,
  default_time, payoff_time, status_time,
  case when isnan(lgd_time) then null else lgd_time end as lgd_time,
  case when isnan(recovery_res) then null else recovery_res end as recovery_res,
  delivered_at, record_no
from ranked where rn = 1
"""
