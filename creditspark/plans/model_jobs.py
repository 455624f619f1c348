"""PD and LGD model jobs: fits, frozen-coefficient scoring, recalibration and model comparisons."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.functions.columns import clip_prob, cross_entropy, inv_logit, null_double, safe_div
from creditspark.operators import explore, glm, penalized
from creditspark.operators.transforms import Levels, attach, spline_absolute
from creditspark.operators.validation import auc, summary
from creditspark.plans.feature_jobs import LGD_DRIVERS, PD_DRIVERS, lgd_panel, standardized_pd_panel
from creditspark.plans.panel_reports import load_feature_panel, load_panel, ltv_band, stored_pd_drivers
from creditspark.plans.woe_jobs import fit_feature_woe
from creditspark.session import new_run_dir
from creditspark.sources.tables import read_table

Z_DRIVERS = [f"z_{c}" for c in PD_DRIVERS]
Z_LGD = [f"z_{c}" for c in LGD_DRIVERS]
CRISIS_WINDOW = (27, 40)
PENALTY_GRID = [0.001, 0.01, 0.1, 1.0]


def pd_fit_rows(spark: SparkSession, data_dir: str, split: str | None = None) -> DataFrame:
    """Scaled PD drivers and outcome (both splits, or the train rows alone) with every driver non-null."""
    scaled, _ = standardized_pd_panel(stored_pd_drivers(spark, data_dir, split))
    return scaled.dropna(subset=Z_DRIVERS + ["default_time"])


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def fit_pd_model(rows: DataFrame, link: str = "logit") -> glm.GlmFit:
    return glm.fit_binary(_train(rows), "default_time", Z_DRIVERS, link=link)


def pd_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = fit_pd_model(pd_fit_rows(spark, data_dir), "logit")
    fit.save(spark, new_run_dir(spark, "pd_logit_fit") + "/model")
    return fit.summary(spark)


def pd_probit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_pd_model(pd_fit_rows(spark, data_dir), "probit").summary(spark)


def compare_links(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = pd_fit_rows(spark, data_dir, "train")
    logit, probit = fit_pd_model(rows, "logit"), fit_pd_model(rows, "probit")
    scored = rows.select(logit.predict().alias("logit"), probit.predict().alias("probit"))
    desc = explore.describe(scored, ["logit", "probit"]).withColumnRenamed("column_name", "link")
    corr = explore.correlation_matrix(scored, ["logit", "probit"]).where((F.col("col_a") == "logit") & (F.col("col_b") == "probit"))
    return attach(desc, corr.select("corr")).select("link", "n", "mean", "std", "min", "p25", "median", "p75", "max", "corr")


def penalized_logit_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso and ridge fits over the C grid, all fitted in the same aggregate passes."""
    rows = pd_fit_rows(spark, data_dir, "train")
    grid = [(pen, c) for pen in ("l1", "l2") for c in PENALTY_GRID]
    fits = glm.fit_binary_many(rows, "default_time", Z_DRIVERS, specs=[glm.Spec(penalty=p, C=c) for p, c in grid])
    out = [(pen, float(c), t, float(b)) for (pen, c), f in zip(grid, fits) for t, b in zip(f.terms, f.coef)]
    return spark.createDataFrame(out, "penalty string, C double, term string, estimate double")


def loss_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and cross-entropy of ``beta * x`` for 41 betas, all in one aggregate pass."""
    rows = pd_fit_rows(spark, data_dir, "train").select(F.col("z_FICO_orig_time").alias("x"), F.col("default_time").cast("double").alias("y"))
    betas = [round(-2.0 + 0.1 * i, 10) for i in range(41)]
    x, y = F.col("x"), F.col("y")
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, b in enumerate(betas):
        aggs.append(F.avg((y - F.lit(b) * x) ** 2).alias(f"mse{i}"))
        aggs.append(F.avg(cross_entropy(inv_logit(F.lit(b) * x), y)).alias(f"ce{i}"))
    stats = rows.agg(*aggs)
    entries = [F.struct(F.lit(b).alias("beta"), F.col(f"mse{i}").alias("mse"), F.col(f"ce{i}").alias("cross_entropy")) for i, b in enumerate(betas)]
    return stats.select(F.explode(F.array(*entries)).alias("e"), "n").select("e.beta", "e.mse", "e.cross_entropy", "n")


def gradient_descent_trace(spark: SparkSession, data_dir: str, steps: int = 200, lr: float = 0.1) -> DataFrame:
    """Full-batch gradient descent on ``(1, x)`` with the loss after every step.

    Rows are first collapsed to distinct ``(x, y)`` with counts; each step is one aggregate pass over that
    persisted table.
    """
    rows = pd_fit_rows(spark, data_dir, "train").select(F.col("z_FICO_orig_time").alias("x"), F.col("default_time").cast("double").alias("y"))
    collapsed = rows.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("w")).persist()
    try:
        trace = []
        b0 = b1 = 0.0

        def stats(c0, c1):
            eta = F.lit(c0) + F.lit(c1) * F.col("x")
            p = inv_logit(eta)
            r = collapsed.agg((F.sum(F.col("w") * (p - F.col("y"))) / F.sum("w")).alias("g0"),
                              (F.sum(F.col("w") * F.col("x") * (p - F.col("y"))) / F.sum("w")).alias("g1"),
                              (F.sum(F.col("w") * cross_entropy(clip_prob(p), F.col("y"))) / F.sum("w")).alias("loss")).first()
            return r.g0, r.g1, r.loss

        g0, g1, loss = stats(b0, b1)
        trace.append((0, b0, b1, loss))
        for step in range(1, steps + 1):
            b0, b1 = b0 - lr * g0, b1 - lr * g1
            g0, g1, loss = stats(b0, b1)
            trace.append((step, b0, b1, loss))
    finally:
        collapsed.unpersist()
    return spark.createDataFrame(trace, "step int, b0 double, b1 double, loss double")


def stratified_folds(rows: DataFrame, k: int = 5, label: str = "default_time") -> DataFrame:
    """Fold = floor(k r / m) with r the 0-based position of a row within its class ordered by (time, id).

    Positions come from per-(class, time) counts (a small table) plus a
    running count of ids inside each (class, time) cell.
    """
    from creditspark.operators.ranks import running_totals
    from pyspark.sql import Window

    cells = rows.groupBy(label, "time").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(label).orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(label, "time", F.coalesce(F.sum("__c").over(w), F.lit(0)).alias("__before"),
                         F.sum("__c").over(Window.partitionBy(label)).alias("__m"))
    within = running_totals(rows.select(label, "time", "id").withColumn("__w1", F.lit(1)), [label, "time"], "id", ["__w1"])
    pos = within.select(label, "time", "id", (F.col("cum___w1") - 1).alias("__r0")).join(cells, [label, "time"])
    fold = F.floor(F.lit(float(k)) * (F.col("__r0") + F.col("__before")) / F.col("__m")).cast("int")
    return rows.join(pos.select(label, "time", "id", fold.alias("fold")), [label, "time", "id"])


def cross_validate_logit(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    rows = stratified_folds(pd_fit_rows(spark, data_dir, "train"), k).persist()
    try:
        fits = glm.fit_binary_many(rows, "default_time", Z_DRIVERS, specs=[glm.Spec(mask=F.col("fold") != j) for j in range(k)])
        pd_col = F.lit(None).cast("double")
        for j, f in enumerate(fits):
            pd_col = F.when(F.col("fold") == j, f.predict()).otherwise(pd_col)
        scored = rows.select("fold", pd_col.alias("fit"), F.col("default_time").cast("double").alias("outcome"))
        ll = scored.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), (-F.avg(cross_entropy(clip_prob("fit"), F.col("outcome")))).alias("neg_log_loss"))
        out = ll.join(auc(scored, ["fold"]), "fold").select(F.col("fold").cast("int"), "n", "neg_log_loss", "auc")
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()


def pd_model_persist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a new session and score fit and test rows with both models."""
    rows = pd_fit_rows(spark, data_dir)
    fit = fit_pd_model(rows, "logit")
    path = new_run_dir(spark, "pd_model_persist") + "/model"
    fit.save(spark, path)
    reloaded = glm.GlmFit.load(spark.newSession(), path)
    return rows.select("id", "time", "split", fit.predict().alias("pd_before"), reloaded.predict().alias("pd_after"))


def stability_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit with a crisis dummy and its interaction with house prices; joint Wald test of both."""
    panel = load_panel(spark, data_dir).where((F.col("time") <= 40) & F.col("hpi_time").isNotNull() & F.col("default_time").isNotNull())
    crisis = F.when((F.col("time") > 26) & (F.col("time") <= 40), F.lit(1.0)).otherwise(F.lit(0.0))
    rows = panel.select("default_time", "hpi_time", crisis.alias("crisis")).withColumn("interact_hpi", F.col("hpi_time") * F.col("crisis"))
    fit = glm.fit_binary(rows, "default_time", ["hpi_time", "interact_hpi", "crisis"])
    w, p = glm.wald_test(fit, ["interact_hpi", "crisis"])
    table = fit.summary(spark).select("term", "estimate", "std_error", "z_stat", "p_value")
    return table.withColumn("wald_chi2", F.lit(w).cast("double")).withColumn("wald_p", F.lit(p).cast("double"))


# Frozen coefficient sets -------------------------------------------------------------------

def crisis_flag(time: Column | None = None) -> Column:
    time = F.col("time") if time is None else time
    return F.when((time >= CRISIS_WINDOW[0]) & (time <= CRISIS_WINDOW[1]), F.lit(1.0)).otherwise(F.lit(0.0))


def frozen_models(spark: SparkSession, data_dir: str) -> dict[str, tuple[str, list[tuple[str, float]]]]:
    """Model name -> (link, [(term, estimate)]) from ``model_terms`` (a fixed, small table)."""
    out: dict[str, tuple[str, list[tuple[str, float]]]] = {}
    for r in read_table(spark, data_dir, "model_terms").orderBy("model", "term").collect():
        out.setdefault(r.model, (r.link, []))[1].append((r.term, float(r.estimate)))
    return out


def frozen_eta(terms: list[tuple[str, float]], crisis: Column | None = None, values: dict[str, Column] | None = None) -> Column:
    """Linear predictor of a frozen model; any NULL term value makes it NULL."""
    vals = values or {}
    c = crisis if crisis is not None else crisis_flag()
    eta = F.lit(0.0)
    for term, est in terms:
        if term == "intercept":
            v = F.lit(1.0)
        elif term == "crisis":
            v = c
        elif term.startswith("crisis_x_"):
            base = term[len("crisis_x_"):]
            v = c * vals.get(base, F.col(base)).cast("double")
        else:
            v = vals.get(term, F.col(term)).cast("double")
        eta = eta + F.lit(est) * v
    return eta


def score_rows(df: DataFrame, models: dict[str, tuple[str, list[tuple[str, float]]]], keep=("id", "time")) -> DataFrame:
    """One row per (model, row): ``model, keep..., eta, score``."""
    entries = []
    for name, (link, terms) in sorted(models.items()):
        eta = frozen_eta(terms)
        entries.append(F.struct(F.lit(name).alias("model"), eta.alias("eta"), glm.link_inverse(eta, link).alias("score")))
    return df.select(*keep, F.explode(F.array(*entries)).alias("e")).select("e.model", *keep, "e.eta", "e.score")


def score_with_model_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = load_feature_panel(spark, data_dir)
    return score_rows(feats, frozen_models(spark, data_dir))


def recalibrate_pd(spark: SparkSession, data_dir: str, model: str = "pd_logit_ref", target: float = 0.05) -> DataFrame:
    feats = load_feature_panel(spark, data_dir)
    link, terms = frozen_models(spark, data_dir)[model]
    eta = frozen_eta(terms)
    rows = feats.select("id", "time", "default_time", eta.alias("eta")).where(F.col("eta").isNotNull())
    obs = rows.agg(F.avg("default_time").alias("observed"))
    logit_t = float(np.log(target / (1 - target)))
    shift = F.when((F.col("observed") > 0) & (F.col("observed") < 1),
                   F.lit(logit_t) - F.log(F.col("observed") / (F.lit(1.0) - F.col("observed"))))
    out = attach(rows, obs.withColumn("shift", shift))
    return out.select("id", "time", glm.link_inverse(F.col("eta"), link).alias("pd"),
                      inv_logit(F.col("eta") + F.col("shift")).alias("pd_recal"), "shift", "observed")


def scenario_pd_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean PDs of the latest portfolio under every macro scenario.

    The scenario table is small and fixed; it is attached to each loan as one
    array and exploded, then averaged per scenario with partial aggregation.
    """
    feats = load_feature_panel(spark, data_dir)
    latest = feats.agg(F.max("time").alias("__t"))
    port = feats.join(latest, feats["time"] == latest["__t"]).drop("__t")
    scen = read_table(spark, data_dir, "macro_scenarios")
    macro = ["hpi_time", "gdp_time", "uer_time", "rate_time"]
    packed = scen.agg(F.collect_list(F.struct("scenario_id", "scenario", *macro)).alias("__s"))
    rows = attach(port, packed).select("*", F.explode("__s").alias("s")).drop("__s")
    values = {m: F.col(f"s.{m}") for m in macro}
    models = frozen_models(spark, data_dir)
    lc, tc = models["pd_logit_crisis"]
    lr, tr = models["pd_logit_ref"]
    pn = glm.link_inverse(frozen_eta(tc, F.lit(0.0), values), lc)
    pc = glm.link_inverse(frozen_eta(tc, F.lit(1.0), values), lc)
    pr = glm.link_inverse(frozen_eta(tr, None, values), lr)
    return rows.groupBy(F.col("s.scenario_id").alias("scenario_id"), F.col("s.scenario").alias("scenario"), F.col("s.hpi_time").alias("hpi_time")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(pn).alias("mean_pd_normal"), F.avg(pc).alias("mean_pd_crisis"), F.avg(pr).alias("mean_pd_ref"))


def compare_ltv_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polynomial, spline, band and WOE logits of default on LTV, compared per LTV band."""
    feats = load_feature_panel(spark, data_dir).where(F.col("LTV_time").isNotNull())
    _, woe_model = fit_feature_woe(feats)
    x = F.col("LTV_time")
    rows = feats.select("id", "time", "default_time", "LTV_time", ltv_band().alias("ltv_band"),
                        woe_model.woe_column("LTV_time").alias("LTV_time_WOE"))
    rows = rows.withColumns({"ltv_p1": x, "ltv_p2": x * x, "ltv_p3": x * x * x, "ltv_sa80": spline_absolute(x, 80.0), "ltv_sa120": spline_absolute(x, 120.0)})
    bands = Levels(column="ltv_band", levels=[str(v) for v in sorted(r[0] for r in rows.select("ltv_band").distinct().collect())])
    band_cols = {f"band_{v}": F.when(F.col("ltv_band") == int(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in bands.levels[1:]}
    rows = rows.withColumns(band_cols).persist()
    try:
        poly = glm.fit_binary(rows, "default_time", ["ltv_p1", "ltv_p2", "ltv_p3"])
        spline = glm.fit_binary(rows, "default_time", ["LTV_time", "ltv_sa80", "ltv_sa120"])
        band = glm.fit_binary(rows, "default_time", list(band_cols))
        woe = glm.fit_binary(rows, "default_time", ["LTV_time_WOE"])
        out = rows.groupBy("ltv_band").agg(
            F.count(F.lit(1)).alias("rows"), F.avg("default_time").alias("default_rate"), F.avg("LTV_time").alias("mean_ltv"),
            F.avg(poly.predict()).alias("fit_poly"), F.avg(spline.predict()).alias("fit_spline"),
            F.avg(band.predict()).alias("fit_band"), F.avg(woe.predict()).alias("fit_woe"))
        return spark.createDataFrame(out.collect(), out.schema)
    finally:
        rows.unpersist()


# LGD models ----------------------------------------------------------------------------------

def lgd_fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = lgd_panel(load_panel(spark, data_dir))
    return rows.dropna(subset=["lgd_time"] + Z_LGD)


def lgd_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return glm.fit_ols(_train(lgd_fit_rows(spark, data_dir)), "lgd_time", Z_LGD).summary(spark)


def lgd_penalized_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso and ridge LGD models with state effects over the C grid (a smaller C penalises more), with their errors.

    One pass over the rows gives the sums that all eight fits and both errors need; each lasso starts from the one before.
    """
    rows = lgd_fit_rows(spark, data_dir).select("split", "lgd_time", "state_orig_time", *Z_LGD).persist()
    try:
        states = Levels.fit(_train(rows), "state_orig_time").dummy_columns("state_")
        features = {c: F.col(c) for c in Z_LGD} | {name: F.coalesce(c, F.lit(0.0)) for name, c in states.items()}
        moments = penalized.split_moments(rows, "lgd_time", features, {s: F.col("split") == s for s in ("train", "test")})
    finally:
        rows.unpersist()
    out, start = [], None
    for c in PENALTY_GRID:
        start = penalized.lasso(moments["train"], 1 / c, start)
        for penalty, coef in (("lasso", start), ("ridge", penalized.ridge(moments["train"], 1 / c))):
            errors = moments["train"].mse(coef), moments["test"].mse(coef)
            out += [(penalty, c, term, float(b), *errors) for term, b in zip([penalized.INTERCEPT, *features], coef)]
    return spark.createDataFrame(out, "penalty string, C double, term string, estimate double, train_mse double, test_mse double")


def lgd_ltv_origin_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir).where((F.col("default_time") == 1) & F.col("lgd_time").isNotNull() & F.col("LTV_time").isNotNull())
    xy = panel.select((F.col("LTV_time") / 100.0).alias("x"), F.col("lgd_time").alias("y"))
    s = xy.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"))
    s = s.withColumn("slope", safe_div(F.col("sxy"), F.col("sxx")))
    sse = attach(xy, s.select("slope")).agg(F.sum((F.col("y") - F.col("slope") * F.col("x")) ** 2).alias("sse"))
    out = attach(s, sse)
    se = F.when(F.col("n") >= 2, F.sqrt(safe_div(F.col("sse"), (F.col("n") - 1) * F.col("sxx"))))
    return out.select("n", "slope", se.alias("std_error"))


def lgd_gradient_descent(spark: SparkSession, data_dir: str, start: float = 0.1, rate: float = 0.01, steps: int = 1000) -> DataFrame:
    """Slope and squared loss of LGD on LTV after every step of gradient descent.

    Each step shrinks the distance to the least-squares slope by the same factor, so three means over the rows give all steps.
    """
    panel = load_panel(spark, data_dir).where((F.col("default_time") == 1) & F.col("lgd_time").isNotNull() & F.col("LTV_time").isNotNull())
    x, y = F.col("LTV_time") / 100.0, F.col("lgd_time")
    means = panel.agg(F.avg(x * x).alias("xx"), F.avg(x * y).alias("xy"), F.avg(y * y).alias("yy"))
    best = F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).when(F.col("xx") == 0, start)
    path = means.withColumn("best", best).withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
    beta = F.col("best") + (start - F.col("best")) * F.pow(1 - 2 * rate * F.col("xx"), F.col("step"))
    least = F.greatest(F.col("yy") - F.col("best") * F.col("xy"), F.when(F.col("yy").isNotNull(), 0.0))
    return path.withColumn("beta", beta).select("step", "beta", (least + F.col("xx") * (F.col("beta") - F.col("best")) ** 2).alias("loss"))


def lgd_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = lgd_fit_rows(spark, data_dir)
    fit = glm.fit_ols(_train(rows), "lgd_time", Z_LGD)
    run = new_run_dir(spark, "lgd_backtest")
    fit.save(spark, run + "/model")
    scored = rows.select("id", "time", "split", fit.predict().alias("fit"), F.col("lgd_time").alias("outcome"))
    scored.write.mode("errorifexists").partitionBy("split").parquet(run + "/scored")
    stored = spark.read.parquet(run + "/scored")
    return summary(stored, ["split"], continuous=True)


def polynomial_degree_sweep(spark: SparkSession, data_dir: str, degrees=(1, 3, 20)) -> DataFrame:
    """Train and test MSE of polynomial LGD fits in x = z_equity_time mapped to [-1, 1] by train range.

    The fits use the Chebyshev basis of the same degree, which spans the same
    polynomials as the powers of x but keeps the Gram matrix well conditioned;
    fitted values, and so the errors, are those of the power-basis fit.
    """
    rows, _ = lgd_panel(load_panel(spark, data_dir))
    rows = rows.where(F.col("lgd_time").isNotNull() & F.col("z_equity_time").isNotNull())
    rng = _train(rows).agg(F.min("z_equity_time").alias("__lo"), F.max("z_equity_time").alias("__hi"))
    span = F.col("__hi") - F.col("__lo")
    xcol = F.when(span > 0, F.lit(2.0) * (F.col("z_equity_time") - F.col("__lo")) / span - F.lit(1.0)).otherwise(F.lit(0.0))
    rows = attach(rows, rng).withColumn("__x", xcol).persist()
    try:
        top = max(degrees)
        # Chebyshev polynomials in closed form: cos(k acos x) inside [-1, 1], cosh(k acosh |x|) outside.
        x = F.col("__x")

        def cheb(k: int) -> Column:
            sign = F.lit(-1.0 if k % 2 else 1.0)
            return (F.when(x > 1, F.cosh(F.lit(float(k)) * F.acosh(x)))
                    .when(x < -1, sign * F.cosh(F.lit(float(k)) * F.acosh(-x)))
                    .otherwise(F.cos(F.lit(float(k)) * F.acos(x))))

        basis = rows.select("split", "lgd_time", *[cheb(k).alias(f"__t{k}") for k in range(1, top + 1)]).persist()
        out = []
        for d in degrees:
            names = [f"__t{k}" for k in range(1, d + 1)]
            fit = glm.fit_ols(basis, "lgd_time", names, mask=F.col("split") == "train")
            err = basis.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("lgd_time") - fit.predict()) ** 2).alias("mse"))
            out += [(int(d), r.split, int(r.n), float(r.mse)) for r in err.collect()]
        basis.unpersist()
        return spark.createDataFrame(out, "degree int, split string, n bigint, mse double")
    finally:
        rows.unpersist()
