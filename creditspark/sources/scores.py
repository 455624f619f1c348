"""Model outputs: current scores and the validation rows they are measured on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.sources.panel import current_panel, latest_per_key
from creditspark.sources.tables import nan_to_null, read_table

SCORE_COLUMNS = ["model", "id", "time", "score_id", "score", "scored_at"]


def current_scores(model_scores: DataFrame) -> DataFrame:
    """Latest score per (model, id, time): latest ``scored_at``, ties to the larger ``score_id``.

    NaN scores become NULL; out-of-range scores are kept.
    """
    picked = latest_per_key(model_scores, ["model", "id", "time"], ["scored_at", "score_id"], SCORE_COLUMNS)
    return nan_to_null(picked, ["score"]).select(*SCORE_COLUMNS)


def scores_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_scores(read_table(spark, data_dir, "model_scores"))


def pd_validation_rows(scores: DataFrame, panel: DataFrame, prefix: str = "pd_") -> DataFrame:
    """Scores of PD models in [0, 1] joined to realised defaults: ``model, id, time, fit, outcome``."""
    s = scores.where(F.col("model").startswith(prefix) & F.col("score").isNotNull() & F.col("score").between(0.0, 1.0))
    p = panel.where(F.col("default_time").isin(0, 1)).select("id", "time", "default_time")
    return s.join(p, ["id", "time"]).select(
        "model", "id", "time", F.col("score").alias("fit"), F.col("default_time").cast("double").alias("outcome")
    )


def lgd_validation_rows(scores: DataFrame, panel: DataFrame, prefix: str = "lgd_") -> DataFrame:
    """Scores of LGD models joined to realised loss rates: ``model, id, time, fit, outcome``."""
    s = scores.where(F.col("model").startswith(prefix) & F.col("score").isNotNull())
    p = panel.where(F.col("lgd_time").isNotNull()).select("id", "time", "lgd_time")
    return s.join(p, ["id", "time"]).select("model", "id", "time", F.col("score").alias("fit"), F.col("lgd_time").alias("outcome"))


def load_pd_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = current_panel(read_table(spark, data_dir, "loan_quarters"), ["default_time"])
    return pd_validation_rows(scores_current(spark, data_dir), panel)


def load_lgd_validation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = current_panel(read_table(spark, data_dir, "loan_quarters"), ["lgd_time"])
    return lgd_validation_rows(scores_current(spark, data_dir), panel)


# DuckDB statement of the current-score rule, used in tests.
SCORES_CURRENT_SQL = """
select model, id, time, score_id, case when isnan(score) then null else score end as score, scored_at
from (select *, row_number() over (partition by model, id, time order by scored_at desc, score_id desc) as rn from model_scores)
where rn = 1
"""
