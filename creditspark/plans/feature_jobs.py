"""Feature preparation jobs: scaling, imputation, outliers, non-linear terms, dummies and LGD data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditspark.operators.features import SPLIT_THRESHOLD, feature_rows, split_by_time
from creditspark.operators.lgd import clip_unit_interval, resolution_bias
from creditspark.operators.ranks import running_totals
from creditspark.operators.transforms import (Levels, Standardizer, attach, minmax_scale, quantile_row, spline_absolute,
                                              spline_relative, winsorize)
from creditspark.plans.panel_reports import PD_DRIVERS, load_feature_panel, load_panel
from creditspark.plans.validation_jobs import fico_class
from creditspark.session import new_run_dir

LGD_DRIVERS = ["cep_time", "equity_time", "interest_rate_time", "FICO_orig_time", "REtype_CO_orig_time", "REtype_PU_orig_time", "gdp_time"]


def fit_pd_scaler(feats: DataFrame) -> Standardizer:
    return Standardizer.fit(feats.where(F.col("split") == "train"), PD_DRIVERS)


def standardized_pd_panel(feats: DataFrame, scaler: Standardizer | None = None) -> tuple[DataFrame, Standardizer]:
    scaler = scaler or fit_pd_scaler(feats)
    return scaler.transform(feats), scaler


def standardize_pd_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the PD drivers with train means and deviations; store the fitted parameters."""
    scaled, scaler = standardized_pd_panel(load_feature_panel(spark, data_dir))
    scaler.save(spark, new_run_dir(spark, "standardize_pd_features") + "/scaler")
    return scaled.select("id", "time", "split", *[f"z_{c}" for c in PD_DRIVERS])


def fico_rules(panel: DataFrame, fico: str = "FICO_orig_time") -> DataFrame:
    """One row of imputation parameters fitted on ``panel``: constant, median and OLS on LTV."""
    f = F.col(fico)
    classed = panel.select(fico, "LTV_time", "default_time", fico_class(fico).alias("__cls"))
    null_rate = classed.where(f.isNull()).agg(F.avg("default_time").alias("__null_rate"))
    per_class = classed.where(f.isNotNull() & F.col("__cls").between(1, 9)).groupBy("__cls").agg(
        F.avg("default_time").alias("__rate"), F.avg(fico).alias("__mean"))
    scored = attach(per_class, null_rate).withColumn("__gap", F.abs(F.col("__rate") - F.col("__null_rate")))
    const = scored.where(F.col("__gap").isNotNull()).agg(F.min_by("__mean", F.struct("__gap", "__cls")).alias("const_value"))
    median = quantile_row(panel, fico, [0.5], ["median_value"])
    ols = panel.where(f.isNotNull() & F.col("LTV_time").isNotNull()).agg(
        F.regr_intercept(fico, "LTV_time").alias("ols_a"), F.regr_slope(fico, "LTV_time").alias("ols_b"))
    return attach(attach(const, median), ols)


def apply_fico_rules(df: DataFrame, rules: DataFrame, fico: str = "FICO_orig_time") -> DataFrame:
    f = F.col(fico)
    out = attach(df, rules)
    return out.withColumns({
        "fico_const": F.coalesce(f, F.col("const_value")),
        "fico_median": F.coalesce(f, F.col("median_value")),
        "fico_ols": F.coalesce(f, F.col("ols_a") + F.col("ols_b") * F.col("LTV_time")),
    }).drop("const_value", "median_value", "ols_a", "ols_b")


def fico_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir)
    out = apply_fico_rules(panel.withColumn("fico_class", fico_class()), fico_rules(panel))
    return out.select("id", "time", "FICO_orig_time", "fico_class", "fico_const", "fico_median", "fico_ols")


def hash_mask(eligible: DataFrame, share: float = 0.8) -> DataFrame:
    """Flag the floor(share * n) rows whose md5 of ``id:time`` sorts first (``__masked``).

    The order key is the first 15 hex digits as a number, ranked with bucketed
    running counts; rows sharing a prefix are ordered by the full hash inside
    their (tiny) prefix group.
    """
    h = F.md5(F.concat_ws(":", F.col("id").cast("string"), F.col("time").cast("string")))
    rows = eligible.withColumn("__h", h).withColumn("__hk", F.conv(F.substring("__h", 1, 15), 16, 10).cast("long"))
    rt = running_totals(rows.select("__hk").withColumn("__w1", F.lit(1)), [], "__hk", ["__w1"])
    k = rows.agg(F.floor(F.count(F.lit(1)) * share).alias("__k"))
    tagged = rows.join(rt.select("__hk", "__w1", "cum___w1"), "__hk")
    tagged = attach(tagged, k)
    before = F.col("cum___w1") - F.col("__w1")
    pos = F.row_number().over(Window.partitionBy("__hk").orderBy("__h"))
    masked = (F.col("cum___w1") <= F.col("__k")) | ((before < F.col("__k")) & (pos <= F.col("__k") - before))
    return tagged.withColumn("__masked", masked).drop("__h", "__hk", "__w1", "cum___w1", "__k")


def fico_imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir)
    elig = hash_mask(panel.where(F.col("FICO_orig_time") <= 650)).select("id", "time", "__masked")
    marked = panel.join(elig, ["id", "time"], "left").withColumn("__masked", F.coalesce("__masked", F.lit(False)))
    masked = marked.withColumn("__true", F.col("FICO_orig_time")).withColumn(
        "FICO_orig_time", F.when(F.col("__masked"), F.lit(None).cast("double")).otherwise(F.col("FICO_orig_time")))
    imputed = apply_fico_rules(masked, fico_rules(masked)).where(F.col("__masked"))
    strategies = F.array(*[F.struct(F.lit(n).alias("strategy"), F.col(c).alias("v")) for n, c in
                           (("constant", "fico_const"), ("median", "fico_median"), ("ols", "fico_ols"))])
    long = imputed.select("__true", F.explode(strategies).alias("s")).select("s.strategy", "s.v", "__true")
    err = F.col("v") - F.col("__true")
    errors = long.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("masked"), F.sqrt(F.avg(F.when(F.col("v").isNotNull(), err * err))).alias("rmse"),
        F.avg(F.when(F.col("v").isNotNull(), err)).alias("mean_error"))
    every = spark.createDataFrame([("constant",), ("median",), ("ols",)], "strategy string")  # also where nothing was masked
    return every.join(F.broadcast(errors), "strategy", "left").fillna(0, ["masked"])


def winsorize_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    out = winsorize(load_panel(spark, data_dir), "LTV_time", 0.01, 0.99, out="ltv_w")
    return out.select("id", "time", "LTV_time", "ltv_w", "trimmed")


def ltv_nonlinear_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_panel(spark, data_dir).where(F.col("LTV_time").isNotNull()).select("id", "time", "LTV_time")
    x = F.col("LTV_time")
    terms = rows.withColumns({
        "ltv_p2": x * x, "ltv_p3": x * x * x, "ltv_sr80": spline_relative(x, 80.0), "ltv_sr120": spline_relative(x, 120.0),
        "ltv_sa80": spline_absolute(x, 80.0), "ltv_sa120": spline_absolute(x, 120.0),
    })
    terms = minmax_scale(terms, "LTV_time", "ltv_minmax")
    ecdf = running_totals(rows.select("LTV_time").withColumn("__one", F.lit(1)), [], "LTV_time", ["__one"])
    ecdf = ecdf.select("LTV_time", (F.col("cum___one") / F.col("total___one")).alias("ltv_ecdf"))
    out = terms.join(ecdf, "LTV_time")
    return out.select("id", "time", "ltv_p2", "ltv_p3", "ltv_sr80", "ltv_sr120", "ltv_sa80", "ltv_sa120", "ltv_minmax", "ltv_ecdf")


def state_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = load_feature_panel(spark, data_dir)
    levels = Levels.fit(feats.where(F.col("split") == "train"), "state_orig_time")
    levels.save(spark, new_run_dir(spark, "state_dummies") + "/levels")
    return feats.select("id", "time", "state_orig_time", levels.dummies().alias("dummies"))


def lgd_defaults(panel: DataFrame) -> DataFrame:
    """Default rows usable for LGD modelling (PD feature rows before the region exclusion)."""
    return feature_rows(panel).where(F.col("default_time") == 1)


def resolution_bias_lgd(spark: SparkSession, data_dir: str) -> DataFrame:
    out = resolution_bias(lgd_defaults(load_panel(spark, data_dir)))
    return out.select("id", "time", "res_time", F.col("duration").cast("int"), "lgd_time", "imputed")


def lgd_panel(panel: DataFrame, threshold: int = SPLIT_THRESHOLD) -> tuple[DataFrame, Standardizer]:
    """LGD modelling rows: imputed and clipped loss rates, split and train-scaled drivers."""
    rows = resolution_bias(lgd_defaults(panel)).withColumn("lgd_time", clip_unit_interval("lgd_time"))
    rows = split_by_time(rows, threshold)
    scaler = Standardizer.fit(rows.where(F.col("split") == "train"), LGD_DRIVERS)
    return scaler.transform(rows), scaler


def lgd_dataprep(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, scaler = lgd_panel(load_panel(spark, data_dir))
    scaler.save(spark, new_run_dir(spark, "lgd_dataprep") + "/scaler")
    return rows.select("id", "time", "split", "lgd_time", "imputed", "state_orig_time", *[f"z_{c}" for c in LGD_DRIVERS])
