"""Jobs over the current loan panel: profiling, descriptive tables and loan-level derivations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditspark.functions.columns import null_double, safe_div
from creditspark.functions.credit import annuity, period_rate, scheduled_balance
from creditspark.operators import explore
from creditspark.operators.features import FEATURE_INPUTS
from creditspark.operators.features import pd_feature_panel as build_feature_panel
from creditspark.operators.ranks import approx_quantiles, exact_quantiles, unpivot_values
from creditspark.session import new_run_dir, stored
from creditspark.sources.panel import current_panel, write_current_panel
from creditspark.sources.tables import read_table

PD_DRIVERS = ["cep_time", "equity_time", "interest_rate_time", "FICO_orig_time", "gdp_time"]
QUANTILE_COLUMNS = ["FICO_orig_time", "LTV_time", "balance_time", "interest_rate_time"]
QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
CORRELATION_COLUMNS = ["LTV_time", "interest_rate_time", "FICO_orig_time", "hpi_time", "gdp_time", "uer_time", "LTV_orig_time"]
GROUP_MEAN_COLUMNS = ["LTV_time", "FICO_orig_time", "interest_rate_time", "balance_time", "gdp_time", "uer_time"]
LTV_EDGES = [10.0 * k for k in range(1, 15)]  # fixed LTV band edges 10, 20, ..., 140


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row (broadcast equi-join on a constant)."""
    return df.withColumn("__one", F.lit(0)).join(F.broadcast(one_row.withColumn("__one", F.lit(0))), "__one").drop("__one")


def load_panel(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current panel; pass ``columns`` to read and carry only those (plus key and ordering columns)."""
    return current_panel(read_table(spark, data_dir, "loan_quarters"), columns)


def load_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_panel(load_panel(spark, data_dir))


def stored_pd_drivers(spark: SparkSession, data_dir: str, split: str | None = None, last: int | None = None) -> DataFrame:
    """Keys, outcome and drivers of the feature panel as a stored table, for jobs that read them more than once.

    With ``split`` only those rows, with ``last`` only periods up to that one.
    """
    panel = load_panel(spark, data_dir, FEATURE_INPUTS)
    feats = build_feature_panel(panel if last is None else panel.where(F.col("time") <= last))
    rows = feats if split is None else feats.where(F.col("split") == split)
    return stored(rows.select("id", "time", "split", "state_orig_time", "default_time", *PD_DRIVERS), "pd_drivers")


def panel_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current panel and store it as a table partitioned by period."""
    path = new_run_dir(spark, "panel_current") + "/panel"
    return write_current_panel(load_panel(spark, data_dir), path)


def pd_feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the PD feature panel and store it partitioned by split."""
    feats = load_feature_panel(spark, data_dir)
    path = new_run_dir(spark, "pd_feature_panel") + "/features"
    feats.repartitionByRange("split", "time", "id").write.mode("errorifexists").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select(*feats.columns)


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.profile(load_panel(spark, data_dir))


def panel_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir)
    return explore.describe(panel, explore.numeric_columns(panel, exclude=("id", "record_no")))


def status_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.frequency(load_panel(spark, data_dir, ["status_time"]), "status_time")


def status_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir, ["state_orig_time", "status_time"]).where(F.col("state_orig_time").isNotNull())
    return explore.crosstab_status(panel, "state_orig_time")


def status_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.group_means(load_panel(spark, data_dir, ["status_time"] + GROUP_MEAN_COLUMNS), "status_time", GROUP_MEAN_COLUMNS)


def _quantile_table(panel: DataFrame, exact: bool) -> DataFrame:
    long = unpivot_values(panel, [], QUANTILE_COLUMNS)
    fn = exact_quantiles if exact else approx_quantiles
    q = fn(long, ["column_name"], "value", QUANTILE_PROBS)
    grid = panel.sparkSession.createDataFrame([(c, float(p)) for c in QUANTILE_COLUMNS for p in QUANTILE_PROBS], "column_name string, prob double")
    out = grid.join(q, ["column_name", "prob"], "left")
    return out.select("column_name", "prob", F.col("quantile").alias("value"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quantile_table(load_panel(spark, data_dir, QUANTILE_COLUMNS), exact=True)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quantile_table(load_panel(spark, data_dir, QUANTILE_COLUMNS), exact=False)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation_matrix(load_panel(spark, data_dir, CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def ltv_band(column: str = "LTV_time", edges: Sequence[float] = LTV_EDGES):
    """Number of fixed edges <= the value: bins closed on the left, open at both ends; NULL is band 0."""
    x = F.col(column)
    band = sum((F.when(x >= F.lit(e), F.lit(1)).otherwise(F.lit(0)) for e in edges), F.lit(0))
    return F.when(x.isNull(), F.lit(0)).otherwise(band).cast("int")


def ltv_band_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir, ["default_time", "LTV_time"]).where(F.col("default_time").isNotNull())
    return panel.groupBy(ltv_band().alias("ltv_band")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("LTV_time").alias("mean_ltv"), F.avg("default_time").alias("default_rate")
    )


def largest_exposures(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Top loans by balance in the latest period; a top-k (per-partition heaps), not a global sort."""
    panel = load_panel(spark, data_dir)
    latest = panel.agg(F.max("time").alias("__t"))
    rows = panel.join(latest, panel["time"] == latest["__t"]).where(F.col("balance_time").isNotNull())
    best = rows.orderBy(F.col("balance_time").desc(), F.col("id").asc()).limit(top)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("balance_time").desc(), F.col("id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "id", "time", "balance_time", "state_orig_time")


def sample_loans(spark: SparkSession, data_dir: str, n: int = 10, period: int = 60, seed: int = 42) -> DataFrame:
    """Exact-size sample: the ``n`` eligible rows with the smallest seeded hash of their key.

    The hash depends only on the seed and the key, so the same rows come back
    whatever the partitioning; every row is equally likely to be chosen.
    """
    panel = load_panel(spark, data_dir)
    elig = panel.where((F.col("time") == period) & F.col("FICO_orig_time").isNotNull() & F.col("LTV_time").isNotNull())
    h = F.xxhash64(F.lit(seed), F.col("id"), F.col("time"))
    return elig.orderBy(h, "id", "time").limit(n).select("id", "time", "FICO_orig_time", "LTV_time")


def ltv_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir)
    value0 = safe_div(F.col("balance_orig_time"), F.col("LTV_orig_time") / 100.0)
    pv = safe_div(value0 * F.col("hpi_time"), F.col("hpi_orig_time"))
    out = panel.select("id", "time", pv.alias("property_value"), "LTV_time", "balance_time")
    out = out.withColumn("ltv_calc", safe_div(100.0 * F.col("balance_time"), F.col("property_value")))
    return out.select("id", "time", "property_value", "ltv_calc", "LTV_time", (F.col("ltv_calc") - F.col("LTV_time")).alias("ltv_gap"))


def balance_rescales(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir)
    b = F.col("balance_time")
    return panel.select(
        "id", "time",
        safe_div(b, F.col("balance_orig_time")).alias("balance_ratio"),
        (b / 1000.0).alias("balance_k"),
        F.when(b > 0, F.log(b)).otherwise(null_double()).alias("log_balance"),
        (-F.col("FICO_orig_time")).alias("neg_fico"),
    )


def loan_history(spark: SparkSession, data_dir: str, ids: Sequence[int] | None = None) -> DataFrame:
    """Ordered default, liquidity and equity path of the chosen loans.

    Without an explicit list the job reviews the loans that default in the
    latest period that has defaults.
    """
    feats = load_feature_panel(spark, data_dir)
    if ids is None:
        defaults = feats.where(F.col("default_time") == 1)
        last = defaults.agg(F.max("time").alias("__t"))
        chosen = defaults.join(last, defaults["time"] == last["__t"]).select("id").distinct()
        picked = feats.join(chosen, "id", "left_semi")
    else:
        picked = feats.where(F.col("id").isin(list(ids)))
    return picked.select("id", "time", "default_time", "status_time", "cep_time", "equity_time", "balance_time", "LTV_time").orderBy("id", "time")


def amortization_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contractual and accelerated schedule of every loan, one row per period to maturity."""
    panel = load_panel(spark, data_dir)
    first = F.min(F.struct("time", "orig_time", "mat_time", "balance_orig_time", "Interest_Rate_orig_time")).alias("f")
    payoff = F.min(F.when(F.col("payoff_time") == 1, F.col("time"))).alias("payoff_period")
    loans = panel.groupBy("id").agg(first, payoff).select(
        "id", "f.orig_time", "f.mat_time", F.col("f.balance_orig_time").alias("b0"),
        period_rate("f.Interest_Rate_orig_time").alias("r"), "payoff_period",
    )
    term = F.col("mat_time") - F.col("orig_time")
    periods = F.when(term > 0, F.sequence(F.col("orig_time"), F.col("mat_time") - 1)).otherwise(F.array().cast("array<int>"))
    rows = loans.select("*", F.explode(periods).alias("period"))
    j = F.col("period") - F.col("orig_time")
    ok = (F.col("r") != 0) & (term > 0)
    a = F.when(ok, annuity(F.col("r"), F.col("b0"), term))
    acc_term = F.col("payoff_period") - F.col("orig_time")
    acc_ok = ok & F.col("payoff_period").isNotNull() & (F.col("payoff_period") > F.col("orig_time"))
    a_acc = F.when(acc_ok, annuity(F.col("r"), F.col("b0"), acc_term))
    sched = F.greatest(scheduled_balance(F.col("r"), F.col("b0"), a, j), F.lit(0.0))
    accel = F.greatest(scheduled_balance(F.col("r"), F.col("b0"), a_acc, j), F.lit(0.0))
    return rows.select(
        "id", F.col("period").cast("int"), a.alias("annuity"),
        F.when(a.isNotNull(), sched).alias("scheduled_balance"),
        F.when(a_acc.isNotNull(), accel).alias("accelerated_balance"),
    )


def feature_bands_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = load_feature_panel(spark, data_dir)
    long = unpivot_values(feats, ["time"], ["cep_time", "equity_time"], name="feature").where(F.col("value").isNotNull())
    q = exact_quantiles(long, ["time", "feature"], "value", [0.25, 0.5, 0.75])
    wide = q.groupBy("time", "feature").agg(
        F.max("n").alias("n"),
        F.max(F.when(F.col("prob") == 0.25, F.col("quantile"))).alias("p25"),
        F.max(F.when(F.col("prob") == 0.5, F.col("quantile"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("quantile"))).alias("p75"),
    )
    means = long.groupBy("time", "feature").agg(F.avg("value").alias("mean"))
    return wide.join(means, ["time", "feature"]).select("time", "feature", F.col("n").cast("long"), "p25", "median", "p75", "mean")


def default_rate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate by period, vintage and age in one pass and one shuffle."""
    feats = load_feature_panel(spark, data_dir)
    dims = F.array(
        F.struct(F.lit("time").alias("dimension"), F.col("time").cast("int").alias("value")),
        F.struct(F.lit("vintage").alias("dimension"), F.col("vintage").cast("int").alias("value")),
        F.struct(F.lit("age").alias("dimension"), F.col("age").cast("int").alias("value")),
    )
    long = feats.select(F.explode(dims).alias("d"), "default_time").select("d.dimension", "d.value", "default_time")
    agg = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("default_time") == 1).alias("defaults"))
    return agg.select("dimension", "value", "rows", "defaults", safe_div(F.col("defaults"), F.col("rows")).alias("default_rate"))


def state_levels(df: DataFrame, column: str = "state_orig_time") -> list[str]:
    """Sorted distinct region codes; bounded by the number of regions, not by rows."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


def rate_matrix_long(feats: DataFrame) -> DataFrame:
    """Period x state default rates in long form; absent pairs get 0 rows and rate 0.

    The grid is produced by a pivot over the (bounded) list of regions, then
    unpivoted, so no cartesian join is needed.
    """
    rows = feats.where(F.col("state_orig_time").isNotNull())
    levels = state_levels(rows)
    per = rows.groupBy("time", "state_orig_time").agg(F.count(F.lit(1)).alias("rows"), F.sum("default_time").alias("defaults"))
    wide = per.groupBy("time").pivot("state_orig_time", levels).agg(F.first(F.struct("rows", "defaults")))
    cells = [F.struct(F.lit(s).alias("state_orig_time"), F.col(f"`{s}`").alias("c")) for s in levels]
    long = wide.select("time", F.explode(F.array(*cells)).alias("e")).select("time", "e.state_orig_time", "e.c.rows", "e.c.defaults")
    return long.select(
        F.col("time").cast("int"), "state_orig_time", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce(safe_div(F.col("defaults"), F.col("rows")), F.lit(0.0)).alias("default_rate"),
    )


def state_default_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_matrix_long(load_feature_panel(spark, data_dir))


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, restatements, NULLs and NaNs of the delivered records; fails on missing keys."""
    raw = read_table(spark, data_dir, "loan_quarters")
    table = raw.agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("record_no").alias("distinct_records"),
        F.count_if(F.col("id").isNull() | F.col("time").isNull()).alias("__bad_keys"),
    )
    bad = table.select("__bad_keys").first()[0]
    if bad:
        raise ValueError(f"loan_quarters has {bad} records with a NULL id or time")
    restated = raw.groupBy("id", "time").agg(F.count_distinct("record_no").alias("__v")).agg(F.count_if(F.col("__v") > 1).alias("restated_keys"))
    per_col = explore.null_nan_counts(raw)
    totals = attach_one_row(table, restated)
    return attach_one_row(per_col, totals).select(
        "column_name", "records", "distinct_records", (F.col("records") - F.col("distinct_records")).alias("repeated_rows"),
        F.col("restated_keys").cast("long"), "nulls", "nans",
    )


def _over_current(body: str) -> str:
    from creditspark.sources.panel import PANEL_CURRENT_SQL

    return f"with panel as ({PANEL_CURRENT_SQL})\n{body}"


# DuckDB statements of the same reports over the current panel, used as independent checks.
STATUS_FREQUENCY_SQL = _over_current("""
select status_time, false as is_total, count(*) as rows, count(*) / (select count(*) from panel) as share
from panel group by status_time
union all
select null, true, count(*), 1.0 from panel
""")

STATUS_GROUP_MEANS_SQL = _over_current("""
select status_time, count(*) as rows, avg(LTV_time) as mean_LTV_time, avg(FICO_orig_time) as mean_FICO_orig_time,
  avg(interest_rate_time) as mean_interest_rate_time, avg(balance_time) as mean_balance_time,
  avg(gdp_time) as mean_gdp_time, avg(uer_time) as mean_uer_time
from panel group by status_time
""")

STATUS_BY_STATE_SQL = _over_current("""
select state_orig_time, false as is_total,
  count(*) filter (where status_time = 0) as active, count(*) filter (where status_time = 1) as defaults,
  count(*) filter (where status_time = 2) as payoffs, count(*) as total
from panel where state_orig_time is not null group by state_orig_time
union all
select null, true, count(*) filter (where status_time = 0), count(*) filter (where status_time = 1),
  count(*) filter (where status_time = 2), count(*)
from panel where state_orig_time is not null
""")

LTV_BAND_DEFAULT_RATE_SQL = _over_current("""
select cast(case when LTV_time is null then 0 else least(greatest(floor(LTV_time / 10), 0), 14) end as integer) as ltv_band,
  count(*) as rows, avg(LTV_time) as mean_ltv, avg(default_time) as default_rate
from panel where default_time is not null group by 1
""")

FEATURE_QUANTILES_SQL = _over_current("""
, long as (
  select 'FICO_orig_time' as column_name, FICO_orig_time as v from panel
  union all select 'LTV_time', LTV_time from panel
  union all select 'balance_time', balance_time from panel
  union all select 'interest_rate_time', interest_rate_time from panel
), q as (
  select column_name, quantile_cont(v, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) as qs, count(v) as n
  from long group by column_name
)
select column_name, cast([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99][i] as double) as prob, qs[i] as value, n
from q, (select unnest(generate_series(1, 7)) as i) as t
""")
