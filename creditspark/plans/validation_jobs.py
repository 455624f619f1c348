"""Validation jobs for deployed PD and LGD models, measured on current scores and realised outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.functions.columns import safe_div
from creditspark.operators import validation as V
from creditspark.plans.panel_reports import load_feature_panel, load_panel
from creditspark.sources.scores import current_scores, load_lgd_validation_rows, load_pd_validation_rows
from creditspark.sources.tables import read_table

BY = ["model"]
FICO_CLASS_EDGES = [400.0 + 50.0 * k for k in range(9)]  # FICO grade edges 400, 450, ..., 800


def scores_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_scores(read_table(spark, data_dir, "model_scores"))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.summary(load_pd_validation_rows(spark, data_dir), BY)


def lgd_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.summary(load_lgd_validation_rows(spark, data_dir), BY, continuous=True)


def validation_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.time_series(load_pd_validation_rows(spark, data_dir), BY)


def validation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.histogram(load_pd_validation_rows(spark, data_dir), BY)


def validation_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.calibration(load_pd_validation_rows(spark, data_dir), BY)


def hosmer_lemeshow(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.hosmer_lemeshow(V.calibration(load_pd_validation_rows(spark, data_dir), BY), BY)


def confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.confusion(load_pd_validation_rows(spark, data_dir), BY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.classification_report(V.confusion(load_pd_validation_rows(spark, data_dir), BY), BY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.threshold_sweep(load_pd_validation_rows(spark, data_dir), BY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.roc_curve(load_pd_validation_rows(spark, data_dir), BY)


def score_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.entropy_summary(load_pd_validation_rows(spark, data_dir), BY)


def approx_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_pd_validation_rows(spark, data_dir)
    n = rows.groupBy(*BY).agg(F.count(F.lit(1)).alias("n"))
    return n.join(V.approx_auc(rows, BY), BY, "left").select("model", "n", "auc")


def default_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = V.period_counts(load_pd_validation_rows(spark, data_dir), BY)
    out = V.default_count_distribution(counts, BY + ["time"])
    return out.select("model", "time", "d", "n", "p", "observed", "cdf", "tail")


def critical_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = V.period_counts(load_pd_validation_rows(spark, data_dir), BY)
    return V.critical_defaults(counts, BY + ["time"])


def jeffreys_posterior_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = load_pd_validation_rows(spark, data_dir)
    stats = rows.groupBy(*BY).agg(F.count(F.lit(1)).alias("n"), F.sum("outcome").alias("__d"), F.avg("fit").alias("mean_fit"))
    return V.jeffreys_grid(stats, BY)


def fico_class(column: str = "FICO_orig_time"):
    """Number of FICO grade edges <= the score; a missing score is class 0."""
    x = F.col(column)
    k = sum((F.when(x >= F.lit(e), F.lit(1)).otherwise(F.lit(0)) for e in FICO_CLASS_EDGES), F.lit(0))
    return F.when(x.isNull(), F.lit(0)).otherwise(k).cast("int")


def grade_portfolio_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade-level PDs per portfolio and their AUC, computed from (portfolio, grade) counts."""
    panel = load_panel(spark, data_dir, ["default_time", "investor_orig_time", "FICO_orig_time"]).where(F.col("default_time").isin(0, 1))
    cells = panel.groupBy(F.col("investor_orig_time").alias("portfolio"), fico_class().alias("grade")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("default_time").cast("double").alias("defaults"))
    cells = cells.withColumn("pd", F.col("defaults") / F.col("rows"))
    neg = (F.col("rows") - F.col("defaults")).alias("nondefaults")
    a = V.auc_from_counts(cells.select("portfolio", "pd", "defaults", neg), ["portfolio"], "pd", "defaults", "nondefaults")
    port = cells.groupBy("portfolio").agg(F.sum("rows").alias("rows"), F.sum("defaults").alias("__d"), F.count(F.lit(1)).cast("int").alias("grades"))
    return port.join(a, "portfolio").select(
        F.col("portfolio").cast("int"), F.col("rows").cast("long"), safe_div(F.col("__d"), F.col("rows")).alias("default_rate"), "grades", "auc")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = load_feature_panel(spark, data_dir).where(F.col("time") <= 40)
    scores = current_scores(read_table(spark, data_dir, "model_scores")).where(
        (F.col("model") == "pd_logit_v3") & F.col("score").isNotNull() & F.col("score").between(0.0, 1.0)).select("id", "time", "score")
    rows = feats.select("id", "time", "split", "default_time").join(scores, ["id", "time"], "left")
    return rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("default_time").alias("default_rate"),
        F.count("score").alias("scored_rows"), F.avg("score").alias("mean_pd"))


def score_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: repeats, rescored keys, NULL, NaN and out-of-range scores, and orphan (id, time) pairs."""
    raw = read_table(spark, data_dir, "model_scores")
    s = F.col("score")
    base = raw.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("score_id").alias("__ids"),
        F.count_if(s.isNull()).alias("null_scores"), F.count_if(F.isnan(s)).alias("nan_scores"),
        F.count_if(s.isNotNull() & ~F.isnan(s) & ((s < 0) | (s > 1))).alias("out_of_range"))
    rescored = raw.groupBy("model", "id", "time").agg(F.count_distinct("score_id").alias("__v")).groupBy("model").agg(
        F.count_if(F.col("__v") > 1).alias("rescored_keys"))
    keys = load_panel(spark, data_dir, []).select("id", "time")
    orphans = raw.select("model", "id", "time").distinct().join(keys, ["id", "time"], "left_anti").groupBy("model").agg(
        F.count(F.lit(1)).alias("orphans"))
    out = base.join(rescored, "model", "left").join(orphans, "model", "left")
    return out.select("model", "rows", (F.col("rows") - F.col("__ids")).alias("repeated_rows"),
                      F.coalesce("rescored_keys", F.lit(0)).cast("long").alias("rescored_keys"), "null_scores", "nan_scores",
                      "out_of_range", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"))
