"""Expected losses and capital of the loan portfolio under the frozen PD and LGD models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.functions.columns import bound, clip, normal_cdf, normal_quantile
from creditspark.functions.distributions import normal_quantile as normal_quantile_of
from creditspark.operators.features import pd_feature_panel
from creditspark.operators.glm import link_inverse
from creditspark.operators.lgd import resolution_bias
from creditspark.plans.feature_jobs import lgd_defaults
from creditspark.plans.model_jobs import frozen_eta, frozen_models
from creditspark.plans.panel_reports import attach_one_row, load_panel
from creditspark.session import stored

CORRELATION = 0.15  # of mortgage defaults, as the Basel formula sets it
CONFIDENCE = 0.999


def model_score(models: dict, name: str, crisis: Column | None = None) -> Column:
    link, terms = models[name]
    return link_inverse(frozen_eta(terms, crisis), link)


def discounted_losses(pd: Column, lgd: Column, balance: Column, rate: Column, quarters: Column, horizon: Column) -> Column:
    """Expected discounted loss over the next ``horizon`` quarters of a loan that is repaid in ``quarters`` equal instalments.

    The loan survives each quarter with probability 1 - pd, and the balance at the start of quarter j is what the instalments
    have left. The losses form two geometric series, which are added up in closed form.
    """
    v, grown = 1 / (1 + rate), F.pow(1 + rate, quarters)

    def series(ratio: Column) -> Column:
        """1 + ratio + ... over the horizon."""
        return F.when(F.abs(ratio - 1) < 1e-12, horizon.cast("double")).otherwise((1 - F.pow(ratio, horizon)) / (1 - ratio))

    paid_down = v * (grown * series((1 - pd) * v) - series(1 - pd)) / (grown - 1)
    # Without interest the balance falls by the same amount each quarter.
    stay, n = 1 - pd, horizon
    weighted = F.when(pd < 1e-12, n * (n - 1) / 2.0).otherwise((stay - n * F.pow(stay, n) + (n - 1) * F.pow(stay, n + 1)) / (pd * pd))
    straight = series(stay) - weighted / quarters
    return pd * lgd * balance * F.when(F.abs(rate) < 1e-9, straight).otherwise(paid_down)


def credit_loss_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected credit loss of every open loan of the latest portfolio, over one year and over its remaining life."""
    features = pd_feature_panel(load_panel(spark, data_dir))
    latest = features.agg(F.max("time").alias("time"))
    models = frozen_models(spark, data_dir)
    loans = features.join(latest, "time").where("status_time = 0").select(
        "id", "time", "balance_time", model_score(models, "pd_logit_ref").alias("pd"), clip(model_score(models, "lgd_linear_ref"), 0.0, 1.0).alias("lgd"),
        F.greatest(F.col("mat_time") - F.col("time"), F.lit(1)).alias("quarters"), (F.col("interest_rate_time") / 400).alias("rate"),
    )
    columns = [F.col(c) for c in ("pd", "lgd", "balance_time", "rate", "quarters")]
    year, life = (discounted_losses(*columns, horizon) for horizon in (F.least(F.lit(4), F.col("quarters")), F.col("quarters")))
    return loans.select("id", "time", "balance_time", "pd", "lgd", "quarters", year.alias("loss_year"), life.alias("loss_lifetime"))


def worst_case_pd(pd: Column) -> Column:
    """Default probability in a year as bad as one in a thousand, by the one-factor model of the Basel rules."""
    factor = CORRELATION**0.5 * normal_quantile_of(CONFIDENCE)
    return F.when((pd > 0) & (pd < 1), bound((normal_quantile(pd) + factor) / (1 - CORRELATION) ** 0.5, normal_cdf)).otherwise(pd)


def capital_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capital and expected loss of each period's portfolio beside crisis losses and those of the following year.

    Writes the table of loans behind it first.
    """
    panel = stored(load_panel(spark, data_dir), "loan_capital_panel")
    models = frozen_models(spark, data_dir)

    def yearly(score: Column) -> Column:
        return 1 - F.pow(1 - score, 4)

    loans = pd_feature_panel(panel).select(
        "id", "time", F.col("balance_time").alias("ead"), yearly(model_score(models, "pd_logit_ref")).alias("pd"),
        yearly(model_score(models, "pd_logit_crisis", F.lit(1.0))).alias("crisis_pd"), clip(model_score(models, "lgd_linear_ref"), 0.0, 1.0).alias("lgd"),
    )
    loans = loans.dropna()
    loans = stored(loans.withColumn("capital", F.col("ead") * F.col("lgd") * (worst_case_pd(F.col("pd")) - F.col("pd"))), "loan_capital")
    losses = resolution_bias(lgd_defaults(panel)).select("id", F.col("time").alias("lost_at"), "lgd_time")
    lost = losses.join(panel.select("id", F.col("time").alias("lost_at"), "balance_time"), ["id", "lost_at"])
    lost = lost.select("id", (F.col("balance_time") * F.col("lgd_time")).alias("loss"), F.explode(F.sequence(F.col("lost_at") - 3, F.col("lost_at"))).alias("time"))
    realised = loans.select("id", "time").join(lost, ["id", "time"]).groupBy("time").agg(F.coalesce(F.sum("loss"), F.lit(0.0)).alias("realised"))
    totals = loans.groupBy("time").agg(
        F.count("*").alias("loans"), F.sum("ead").alias("exposure"), F.sum(F.col("pd") * F.col("lgd") * F.col("ead")).alias("expected_loss"),
        F.sum(F.col("crisis_pd") * F.col("lgd") * F.col("ead")).alias("crisis_loss"), F.sum("capital").alias("capital"),
    )
    last = loans.agg(F.max("time").alias("last"))
    joined = attach_one_row(totals.join(realised, "time", "left"), last)
    known = F.when(F.col("time") + 3 <= F.col("last"), F.coalesce("realised", F.lit(0.0)))
    out = joined.withColumn("realised_loss", known).drop("realised", "last")
    return out.withColumn("covered", F.col("realised_loss") <= F.col("expected_loss") + F.col("capital"))
