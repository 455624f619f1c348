"""Validation of predictions against outcomes: discrimination, accuracy and calibration.

Every function takes rows ``(by..., fit, outcome)`` and returns one row per
group. Moments come from one aggregate; rank measures (AUC, ROC) use the
bucketed running sums of :mod:`creditspark.operators.ranks`, so no global sort
runs in a single task. P-values are computed on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditspark.functions import distributions as D
from creditspark.functions.columns import EPS, clip_prob, cross_entropy, null_double, safe_div
from creditspark.operators.ranks import bucket_index, count_below, exact_quantiles, running_totals

THRESHOLD = 0.05


def _keys(by: Sequence[str]) -> list[str]:
    return list(by)


def auc(df: DataFrame, by: Sequence[str], fit: str = "fit", label: str = "outcome") -> DataFrame:
    """Exact AUC per group: P(fit of an event > fit of a non-event), ties counting half.

    Returns ``by..., auc`` (NULL when a group lacks events or non-events).
    """
    by = _keys(by)
    w = df.select(*by, F.col(fit).alias("__v"), F.col(label).cast("double").alias("__pos")).withColumn("__neg", F.lit(1.0) - F.col("__pos"))
    return auc_from_counts(w, by, "__v", "__pos", "__neg")


def auc_from_counts(df: DataFrame, by: Sequence[str], value: str, pos: str, neg: str) -> DataFrame:
    """Exact AUC from rows carrying event and non-event counts at a score value.

    Rows may be pre-aggregated (for example one per rating grade); the result
    equals the AUC over the underlying loan rows.
    """
    by = _keys(by)
    w = df.select(*by, F.col(value).alias("__v"), F.col(pos).cast("double").alias("__pos"), F.col(neg).cast("double").alias("__neg"))
    rt = running_totals(w, by, "__v", ["__pos", "__neg"])
    part = F.col("__pos") * (F.col("cum___neg") - F.col("__neg") + F.col("__neg") / 2.0)
    agg = [F.sum(part).alias("__s"), F.max("total___pos").alias("__tot_pos"), F.max("total___neg").alias("__tot_neg")]
    res = rt.groupBy(*by).agg(*agg) if by else rt.agg(*agg)
    value_ = F.when((F.col("__tot_pos") > 0) & (F.col("__tot_neg") > 0), F.col("__s") / (F.col("__tot_pos") * F.col("__tot_neg")))
    return res.select(*by, value_.alias("auc"))


def approx_auc(df: DataFrame, by: Sequence[str], fit: str = "fit", label: str = "outcome", levels: int = 10) -> DataFrame:
    """AUC from ``2**levels`` approximately equal-frequency score buckets, pairs within a bucket as ties.

    Two aggregate passes and no window over rows. The error is at most half
    the share of event/non-event pairs sharing a bucket, about ``n / (2 B N)``
    for ``B`` buckets and ``N`` non-events (below 0.001 for B = 1024 when
    events are the minority).
    """
    by = _keys(by)
    src = df.select(*by, F.col(fit).alias("__v"), F.col(label).cast("double").alias("__pos"))
    if not by:
        src = src.withColumn("__k", F.lit(0))
    keys = by or ["__k"]
    n_edges = (1 << levels) - 1
    probs = [j / (n_edges + 1) for j in range(1, n_edges + 1)]
    edges = src.groupBy(*keys).agg(F.percentile_approx("__v", probs, 20 * (n_edges + 1)).alias("__e"))
    binned = bucket_index(src.join(F.broadcast(edges), keys), "__v", "__e", "__b", levels)
    counts = binned.groupBy(*keys, "__b").agg(F.sum("__pos").alias("__p"), F.sum(F.lit(1.0) - F.col("__pos")).alias("__q"))
    wb = Window.partitionBy(*keys).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("__q").over(wb), F.lit(0.0))
    scored = counts.select(*keys, (F.col("__p") * (below + F.col("__q") / 2.0)).alias("__s"), "__p", "__q")
    res = scored.groupBy(*keys).agg(F.sum("__s").alias("__s"), F.sum("__p").alias("__tot_pos"), F.sum("__q").alias("__tot_neg"))
    value = F.when((F.col("__tot_pos") > 0) & (F.col("__tot_neg") > 0), F.col("__s") / (F.col("__tot_pos") * F.col("__tot_neg")))
    return res.select(*by, value.alias("auc"))


def _moments(df: DataFrame, by: list[str], fit: str, outcome: str, rank_outcome: str) -> DataFrame:
    f, y, yd = F.col(fit), F.col(outcome), F.col(rank_outcome)
    pc = clip_prob(f)
    in_unit = (f >= 0) & (f <= 1) & (y >= 0) & (y <= 1)
    aggs = [
        F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_outcome"), F.avg(f).alias("mean_fit"),
        F.avg((y - f) * (y - f)).alias("__mse"), F.var_pop(y).alias("__vy"), F.var_pop(f).alias("__vf"),
        F.covar_pop(y, f).alias("__cov"),
        F.avg(-(yd * F.log(pc) + (F.lit(1.0) - yd) * F.log1p(-pc))).alias("__ll"),
        F.sum(yd).alias("__d"), F.avg(yd).alias("__mean_d"),
        F.bool_and(in_unit).alias("__unit"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def summary(
    df: DataFrame,
    by: Sequence[str] = (),
    fit: str = "fit",
    outcome: str = "outcome",
    continuous: bool = False,
) -> DataFrame:
    """Ten-metric validation per group.

    ``n, mean_outcome, mean_fit, auc, r2_ols, r2, rmse, log_loss, binomial_p,
    jeffreys_p``. For a continuous outcome (loss rates) the rank and test
    metrics use the outcome binarised at its group mean, and are NULL unless
    every fit and outcome of the group lies in [0, 1].
    """
    by = _keys(by)
    rows = df.select(*by, F.col(fit).alias("fit"), F.col(outcome).cast("double").alias("outcome"))
    if continuous:
        # One mean per group, joined back: a window would put all rows of a group in one task.
        keyed = rows.withColumn("__group", F.struct(F.lit(0).alias("all"), *by))
        means = keyed.groupBy("__group").agg(F.avg("outcome").alias("__mean")).withColumnRenamed("__group", "__of")
        keyed = keyed.join(means, F.col("__group").eqNullSafe(F.col("__of")))
        rows = keyed.select(*by, "fit", "outcome", F.when(F.col("outcome") >= F.col("__mean"), 1.0).otherwise(0.0).alias("outcome_d"))
    else:
        rows = rows.withColumn("outcome_d", F.col("outcome"))
    m = _moments(rows, by, "fit", "outcome", "outcome_d")
    a = auc(rows, by, "fit", "outcome_d")
    joined = m.join(a, by, "left") if by else m.withColumn("__j", F.lit(0)).join(a.withColumn("__j", F.lit(0)), "__j").drop("__j")
    gate = F.col("__unit") if continuous else F.lit(True)
    vy, vf, cov = F.col("__vy"), F.col("__vf"), F.col("__cov")
    r2_ols = F.when((vy > 0) & (vf > 0), (cov * cov) / (vy * vf))
    r2 = F.when(vy > 0, F.lit(1.0) - F.col("__mse") / vy)
    n = F.col("n").cast("double")
    mean_for_tests = F.col("mean_fit")
    out = joined.select(
        *by, F.col("n").cast("long").alias("n"), "mean_outcome", "mean_fit",
        F.when(gate, F.col("auc")).alias("auc"), r2_ols.alias("r2_ols"), r2.alias("r2"), F.sqrt("__mse").alias("rmse"),
        F.when(gate, F.col("__ll")).alias("log_loss"),
        F.when(gate, D.binomial_upper_col(n, F.col("__d"), mean_for_tests)).alias("binomial_p"),
        F.when(gate, D.beta_cdf_col(mean_for_tests, F.col("__d") + 0.5, n - F.col("__d") + 0.5)).alias("jeffreys_p"),
    )
    return out


def time_series(df: DataFrame, by: Sequence[str], time: str = "time", fit: str = "fit", outcome: str = "outcome") -> DataFrame:
    return df.groupBy(*by, time).agg(F.count(F.lit(1)).alias("n"), F.avg(fit).alias("mean_fit"), F.avg(outcome).alias("mean_outcome"))


def histogram(df: DataFrame, by: Sequence[str], fit: str = "fit", bins: int = 20) -> DataFrame:
    """Equal-width density histogram per group; the top edge falls in the last bin; empty bins kept."""
    by = _keys(by)
    stats = df.groupBy(*by).agg(F.min(fit).alias("lo"), F.max(fit).alias("hi"), F.count(F.lit(1)).alias("n"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    tagged = df.select(*by, fit).join(F.broadcast(stats), by) if by else df.select(fit).withColumn("__j", F.lit(0)).join(stats.withColumn("__j", F.lit(0)), "__j")
    b = F.when(F.col("w") > 0, F.least(F.floor((F.col(fit) - F.col("lo")) / F.col("w")), F.lit(bins - 1))).otherwise(F.lit(0))
    counts = tagged.groupBy(*by, b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(*by, "lo", "w", "n", F.explode(F.when(F.col("w") > 0, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(F.array(F.lit(0)))).alias("bin"))
    out = grid.join(counts, by + ["bin"], "left")
    lower = F.col("lo") + F.col("bin") * F.col("w")
    cnt = F.coalesce("count", F.lit(0)).cast("long")
    return out.select(
        *by, F.col("bin").cast("int"), lower.alias("lower"), (lower + F.col("w")).alias("upper"), cnt.alias("count"),
        F.when(F.col("w") > 0, cnt / (F.col("n") * F.col("w"))).alias("density"),
    )


def quantile_bin_edges(df: DataFrame, by: Sequence[str], value: str, bins: int) -> DataFrame:
    """Distinct exact quantiles at ``j / bins``: ``by..., edges`` (sorted array)."""
    probs = [j / bins for j in range(bins + 1)]
    q = exact_quantiles(df, list(by), value, probs)
    agg = F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges")
    return q.groupBy(*by).agg(agg) if by else q.agg(agg)


def assign_quantile_bins(df: DataFrame, edges: DataFrame, by: Sequence[str], value: str, out: str = "bin") -> DataFrame:
    """Bin = number of interior edges strictly below the value (right-closed bins; constant input is bin 0)."""
    interior = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 2, F.lit(0)))
    by = _keys(by)
    if by:
        joined = df.join(F.broadcast(edges), by)
    else:
        joined = df.withColumn("__j", F.lit(0)).join(F.broadcast(edges.withColumn("__j", F.lit(0))), "__j").drop("__j")
    return joined.withColumn(out, count_below(interior, F.col(value)).cast("int")).drop("edges")


def calibration(df: DataFrame, by: Sequence[str], fit: str = "fit", outcome: str = "outcome", bins: int = 10) -> DataFrame:
    by = _keys(by)
    edges = quantile_bin_edges(df, by, fit, bins)
    binned = assign_quantile_bins(df, edges, by, fit)
    return binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"), F.avg(fit).alias("mean_fit"), F.avg(outcome).alias("mean_outcome"))


def hosmer_lemeshow(calib: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hosmer-Lemeshow statistic over calibration bins, with a chi-square p-value (G - 1 degrees of freedom)."""
    by = _keys(by)
    q, n = F.col("mean_fit"), F.col("n").cast("double")
    used = (q > 0) & (q < 1)
    o = n * F.col("mean_outcome")
    term = F.when(used, (o - n * q) * (o - n * q) / (n * q * (F.lit(1.0) - q)))
    agg = [F.count_if(used).cast("int").alias("groups"), F.sum(term).alias("hl")]
    res = calib.groupBy(*by).agg(*agg) if by else calib.agg(*agg)
    res = res.withColumn("dof", (F.col("groups") - 1).cast("int"))
    return res.select(*by, "groups", "dof", F.coalesce("hl", F.lit(0.0)).alias("hl"),
                      F.when(F.col("dof") >= 1, D.chi2_upper_col(F.coalesce("hl", F.lit(0.0)), F.col("dof").cast("double"))).alias("p_value"))


def confusion(df: DataFrame, by: Sequence[str], fit: str = "fit", outcome: str = "outcome", threshold: float = THRESHOLD) -> DataFrame:
    """Counts at a cut-off (positive when fit >= threshold) and the derived rates."""
    by = _keys(by)
    pred = F.col(fit) >= threshold
    y = F.col(outcome) == 1
    aggs = [F.count_if(~pred & ~y).alias("tn"), F.count_if(pred & ~y).alias("fp"),
            F.count_if(~pred & y).alias("fn"), F.count_if(pred & y).alias("tp")]
    c = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    tn, fp, fn, tp = (F.col(k) for k in ("tn", "fp", "fn", "tp"))
    tpr, tnr, ppv = safe_div(tp, tp + fn), safe_div(tn, tn + fp), safe_div(tp, tp + fp)
    return c.select(
        *by, "tn", "fp", "fn", "tp", safe_div(tp + tn, tn + fp + fn + tp).alias("accuracy"), tpr.alias("tpr"), tnr.alias("tnr"),
        (F.lit(1.0) - tnr).alias("fpr"), (F.lit(1.0) - tpr).alias("fnr"), ppv.alias("ppv"),
        safe_div(tn, tn + fn).alias("npv"), (F.lit(1.0) - ppv).alias("fdr"),
    )


def classification_report(conf: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    by = _keys(by)
    tn, fp, fn, tp = (F.col(k).cast("double") for k in ("tn", "fp", "fn", "tp"))

    def f1(p, r):
        return F.when(p.isNotNull() & r.isNotNull(), safe_div(2 * p * r, p + r))

    p0, r0, p1, r1 = safe_div(tn, tn + fn), safe_div(tn, tn + fp), safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    f0, f1_ = f1(p0, r0), f1(p1, r1)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1

    def wmean(a, b):
        return safe_div(a * s0 + b * s1, n)

    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"), s0.alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1_.alias("f1"), s1.alias("support")),
        F.struct(F.lit("macro").alias("label"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1_) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted").alias("label"), wmean(p0, p1).alias("precision"), wmean(r0, r1).alias("recall"),
                 wmean(f0, f1_).alias("f1"), n.alias("support")),
    )
    return conf.select(*by, F.explode(rows).alias("e")).select(*by, "e.label", "e.precision", "e.recall", "e.f1", F.col("e.support").cast("long").alias("support"))


def threshold_sweep(df: DataFrame, by: Sequence[str], fit: str = "fit", outcome: str = "outcome", steps: int = 100) -> DataFrame:
    """Sensitivity and 1 - specificity at thresholds j / steps, j = 0..steps.

    Each row is counted once, in the cell of the largest threshold it reaches;
    the rates then come from running sums over the small (group x threshold)
    table, never from one copy of the data per threshold.
    """
    by = _keys(by)
    src = df if by else df.withColumn("__k", F.lit(0))
    keys = by or ["__k"]
    f = F.col(fit)
    j0 = F.floor(f * steps).cast("int")
    # Correct float rounding so that cell j means j/steps <= fit < (j+1)/steps.
    j1 = F.when(f >= (j0 + 1) / F.lit(float(steps)), j0 + 1).when(f < j0 / F.lit(float(steps)), j0 - 1).otherwise(j0)
    cell = F.least(F.greatest(j1, F.lit(-1)), F.lit(steps))
    y = F.col(outcome).cast("double")
    counts = src.groupBy(*keys, cell.alias("__j")).agg(F.sum(y).alias("__p"), F.sum(F.lit(1.0) - y).alias("__q"))
    totals = counts.groupBy(*keys).agg(F.sum("__p").alias("__tot_pos"), F.sum("__q").alias("__tot_neg"))
    grid = totals.select(*keys, "__tot_pos", "__tot_neg", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("__j"))
    fresh = counts.select(*[F.col(c).alias(c) for c in counts.columns])
    cells = grid.join(fresh, keys + ["__j"], "left")
    wdesc = Window.partitionBy(*keys).orderBy(F.col("__j").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tp = F.sum(F.coalesce("__p", F.lit(0.0))).over(wdesc)
    fp = F.sum(F.coalesce("__q", F.lit(0.0))).over(wdesc)
    out = cells.select(*keys, (F.col("__j") / F.lit(float(steps))).alias("threshold"),
                       safe_div(tp, F.col("__tot_pos")).alias("sensitivity"), safe_div(fp, F.col("__tot_neg")).alias("one_minus_specificity"))
    return out if by else out.drop("__k")


def roc_curve(df: DataFrame, by: Sequence[str], fit: str = "fit", outcome: str = "outcome") -> DataFrame:
    """One point per distinct fit value c (rule fit >= c), plus the origin at threshold infinity."""
    by = _keys(by)
    w = df.select(*by, F.col(fit).alias("__v"), F.col(outcome).cast("double").alias("__pos")).withColumn(
        "__neg", F.lit(1.0) - F.col("__pos")).withColumn("__one", F.lit(1))
    rt = running_totals(w, by, "__v", ["__pos", "__neg", "__one"])
    P, N = F.col("total___pos"), F.col("total___neg")
    tp = P - (F.col("cum___pos") - F.col("__pos"))
    fp = N - (F.col("cum___neg") - F.col("__neg"))
    pts = rt.select(
        *by, (F.col("total___one") - F.col("cum___one") + 1).cast("int").alias("point"), F.col("__v").alias("threshold"),
        F.when((P > 0) & (N > 0), fp / N).alias("fpr"), F.when((P > 0) & (N > 0), tp / P).alias("tpr"),
    )
    origin = rt.groupBy(*by).agg(F.max("total___pos").alias("P"), F.max("total___neg").alias("N")) if by else rt.agg(F.max("total___pos").alias("P"), F.max("total___neg").alias("N"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    start = origin.select(*by, F.lit(0).alias("point"), null_double().alias("threshold"),
                          F.when(ok, F.lit(0.0)).alias("fpr"), F.when(ok, F.lit(0.0)).alias("tpr"))
    return start.unionByName(pts)


def entropy_summary(df: DataFrame, by: Sequence[str], fit: str = "fit", outcome: str = "outcome") -> DataFrame:
    by = _keys(by)
    p = clip_prob(F.col(fit), EPS)
    y = F.col(outcome)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(y == 1, -F.log2(p))).alias("info_bits"),
        F.avg(-(p * F.log(p) + (F.lit(1.0) - p) * F.log1p(-p))).alias("entropy"),
        F.avg(cross_entropy(p, y)).alias("cross_entropy"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def period_counts(df: DataFrame, by: Sequence[str], time: str = "time", fit: str = "fit", outcome: str = "outcome") -> DataFrame:
    """Per group and period: n, mean fit p and observed defaults."""
    return df.groupBy(*by, time).agg(F.count(F.lit(1)).alias("n"), F.avg(fit).alias("p"), F.sum(outcome).cast("long").alias("observed"))


def default_count_distribution(counts: DataFrame, by: Sequence[str], max_d: int = 200) -> DataFrame:
    """Binomial CDF and tail of the default count per group, for d = 0..min(n, max_d)."""
    by = _keys(by)
    rows = counts.select(*by, "n", "p", "observed", F.explode(F.sequence(F.lit(0), F.least(F.col("n"), F.lit(max_d)).cast("int"))).alias("d"))
    n, d, p = F.col("n").cast("double"), F.col("d").cast("double"), F.col("p")
    return rows.select(
        *by, F.col("d").cast("int"), F.col("n").cast("long"), "p", "observed",
        D.binomial_cdf_col(n, d, p).alias("cdf"), D.binomial_upper_col(n, d + 1.0, p).alias("tail"),
    )


def critical_defaults(counts: DataFrame, by: Sequence[str], alpha: float = 0.01) -> DataFrame:
    """Normal-approximation critical default count ``z sqrt(n p (1-p)) + n p`` at confidence 1 - alpha."""
    z = D.normal_quantile(1.0 - alpha)
    n, p = F.col("n").cast("double"), F.col("p")
    k = F.lit(z) * F.sqrt(n * p * (F.lit(1.0) - p)) + n * p
    return counts.select(*by, F.col("n").cast("long"), "p", F.col("observed").cast("long"), k.alias("k_star"),
                         (k / n).alias("p_star"), (F.col("observed") > k).alias("breach"))


def jeffreys_grid(stats: DataFrame, by: Sequence[str], points: int = 999) -> DataFrame:
    """Jeffreys prior and posterior Beta densities of the default rate on the grid x = j / (points + 1)."""
    by = _keys(by)
    n, d = F.col("n").cast("double"), F.col("__d")
    a, b = d + 0.5, n - d + 0.5
    base = stats.select(*by, "mean_fit", a.alias("__a"), b.alias("__b"), D.log_beta_col(a, b).alias("__lb"),
                        D.beta_cdf_col(F.col("mean_fit"), a, b).alias("cdf_at_mean"))
    step = 1.0 / (points + 1)
    grid = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("__j")).withColumn("x", F.col("__j") * step)
    x = F.col("x")
    prior = F.lit(1.0) / (F.lit(3.141592653589793) * F.sqrt(x * (F.lit(1.0) - x)))
    post = F.exp((F.col("__a") - 1) * F.log(x) + (F.col("__b") - 1) * F.log1p(-x) - F.col("__lb"))
    return grid.select(*by, "x", prior.alias("prior"), post.alias("posterior"), "mean_fit", "cdf_at_mean")
