"""Generalised linear models fitted with Spark aggregates.

Binary models (logit, probit) use Newton's method on the log-likelihood: one
aggregate pass per iteration returns the log-likelihood, the score vector and
the observed information matrix, each a sum over rows, so the partial sums
combine map-side and only ``O(p^2)`` numbers per task reach the driver. The
``p x p`` solve runs on the driver. Several models can be fitted in the same
passes (for example the folds of a cross-validation), each restricted to its
own rows by a mask. Penalised fits (L1 and L2 on the slopes) use the same
quadratic model with a proximal (coordinate-descent) step on the driver.

Least squares uses one Gram-matrix aggregate.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.functions import distributions as D
from creditspark.functions.columns import inv_logit, normal_cdf, normal_pdf

INTERCEPT = "intercept"

# Per-partition numpy sums are shipped to workers by value (no package install needed there).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sums_udf(features: list[str], groups: list[tuple[str, str, str]]):
    p = len(features)

    def run(batches):
        acc = np.zeros(len(groups) * (1 + p + p * p))
        for pdf in batches:
            X = pdf[features].to_numpy(dtype=float)
            off = 0
            for w, sc, ll in groups:
                wv = np.nan_to_num(pdf[w].to_numpy(dtype=float))
                sv = np.nan_to_num(pdf[sc].to_numpy(dtype=float))
                lv = np.nan_to_num(pdf[ll].to_numpy(dtype=float))
                acc[off] += lv.sum()
                acc[off + 1:off + 1 + p] += X.T @ sv
                acc[off + 1 + p:off + 1 + p + p * p] += ((X * wv[:, None]).T @ X).ravel()
                off += 1 + p + p * p
        yield pd.DataFrame({"sums": [acc.tolist()]})

    return run


def partition_sums(df: DataFrame, features: list[str], groups: list[tuple[str, str, str]]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """For each ``(w, s, l)`` group: ``sum l``, ``X's`` and ``X' diag(w) X`` over all rows.

    Each task folds its rows into one array with NumPy and emits a single row,
    so the driver adds up ``partitions x groups x p^2`` numbers whatever the
    row count, and no generated aggregate grows with ``p^2``.
    """
    p = len(features)
    rows = df.mapInPandas(_sums_udf(features, groups), "sums array<double>").collect()
    total = np.zeros(len(groups) * (1 + p + p * p))
    for r in rows:
        total += np.asarray(r["sums"], dtype=float)
    out, off = [], 0
    for _ in groups:
        ll = float(total[off])
        g = total[off + 1:off + 1 + p].copy()
        H = total[off + 1 + p:off + 1 + p + p * p].reshape(p, p).copy()
        out.append((ll, g, H))
        off += 1 + p + p * p
    return out


def logit_sums(df: DataFrame, y: str, features: list[str], betas: Sequence[np.ndarray], masks: list[str]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Log-likelihood, score and information of each logit in ``betas`` over the rows where its mask holds.

    The same sums as ``partition_sums`` with a logit's terms, which are worked out beside them, so that rows carry only their features.
    """
    p = len(features)

    def run(batches):
        sums = np.zeros((len(betas), 1 + p + p * p))
        for batch in batches:
            outcome, *rest = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            X = np.column_stack(rest[:p])
            for total, beta, mask in zip(sums, betas, rest[p:], strict=True):
                rows, hit = (X, outcome) if mask.all() else (X[mask], outcome[mask])
                eta = rows @ beta
                small = np.exp(-np.abs(eta))
                mu = np.where(eta >= 0, 1.0, small) / (1.0 + small)
                total[0] += (hit * eta - np.maximum(eta, 0.0) - np.log1p(small)).sum()
                total[1 : 1 + p] += (hit - mu) @ rows
                total[1 + p :] += ((rows * (small / (1.0 + small) ** 2)[:, None]).T @ rows).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([sums.ravel().tolist()])], ["sums"])

    parts = df.select(y, *features, *[F.coalesce(m, F.lit(False)).alias(m) for m in masks]).mapInArrow(run, "sums array<double>").collect()
    total = np.sum([np.zeros(len(betas) * (1 + p + p * p)), *(r["sums"] for r in parts)], axis=0).reshape(len(betas), -1)
    return [(float(t[0]), t[1 : 1 + p], t[1 + p :].reshape(p, p)) for t in total]


def softplus(x: Column) -> Column:
    return F.when(x > 0, x + F.log1p(F.exp(-x))).otherwise(F.log1p(F.exp(x)))


def linear_predictor(terms: Sequence[str], coef: Sequence[float], columns: dict[str, Column] | None = None) -> Column:
    """``sum(coef * value)``; the intercept term has value 1; NULL when any input is NULL."""
    cols = columns or {}
    out = F.lit(0.0)
    for t, b in zip(terms, coef):
        v = F.lit(1.0) if t == INTERCEPT else cols.get(t, F.col(t)).cast("double")
        out = out + F.lit(float(b)) * v
    return out


def link_inverse(eta: Column, link: str) -> Column:
    if link == "logit":
        return inv_logit(eta)
    if link == "probit":
        return normal_cdf(eta)
    if link == "identity":
        return eta
    raise ValueError(f"unknown link {link}")


@dataclass
class GlmFit:
    """A fitted model: coefficients on the original columns and fit statistics."""

    terms: list[str]
    coef: list[float]
    cov: list[list[float]] | None = None
    link: str = "logit"
    n: int = 0
    log_likelihood: float | None = None
    ll_null: float | None = None
    iterations: int = 0
    converged: bool = True
    extra: dict = field(default_factory=dict)

    def eta(self, columns: dict[str, Column] | None = None) -> Column:
        return linear_predictor(self.terms, self.coef, columns)

    def predict(self, columns: dict[str, Column] | None = None) -> Column:
        return link_inverse(self.eta(columns), self.link)

    def std_errors(self) -> list[float | None]:
        if self.cov is None:
            return [None] * len(self.terms)
        return [math.sqrt(v) if v is not None and v >= 0 else None for v in np.diag(np.array(self.cov, dtype=float))]

    def summary(self, spark: SparkSession) -> DataFrame:
        """Coefficient table with z statistics, normal p-values and likelihood statistics."""
        se = self.std_errors()
        ll, l0 = self.log_likelihood, self.ll_null
        pseudo = (1.0 - ll / l0) if (ll is not None and l0 not in (None, 0.0)) else None
        rows = []
        for t, b, s in zip(self.terms, self.coef, se):
            z = b / s if s not in (None, 0.0) else None
            rows.append((t, float(b), s, z, D.normal_two_sided(z) if z is not None else None, int(self.n), ll,
                         -2.0 * ll if ll is not None else None, pseudo))
        schema = ("term string, estimate double, std_error double, z_stat double, p_value double, n bigint, "
                  "log_likelihood double, deviance double, pseudo_r2 double")
        return spark.createDataFrame(rows, schema)

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> GlmFit:
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameter table and the full model description as Parquet."""
        se = self.std_errors()
        rows = [(t, float(b), s) for t, b, s in zip(self.terms, self.coef, se)]
        spark.createDataFrame(rows, "term string, estimate double, std_error double").coalesce(1).write.mode("errorifexists").parquet(f"{path}/terms")
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("errorifexists").parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GlmFit:
        return cls.from_json(spark.read.parquet(f"{path}/model").first()[0])


def _row_terms(link: str, y: Column, eta: Column) -> tuple[Column, Column, Column]:
    """Per-row log-likelihood, score factor d ll / d eta and weight -d2 ll / d eta2."""
    if link == "logit":
        mu = inv_logit(eta)
        return y * eta - softplus(eta), y - mu, mu * (F.lit(1.0) - mu)
    if link == "probit":
        e = F.least(F.greatest(eta, F.lit(-35.0)), F.lit(35.0))
        up, down, dens = normal_cdf(e), normal_cdf(-e), normal_pdf(e)
        ll = F.when(y == 1, F.log(F.greatest(up, F.lit(1e-300)))).otherwise(F.log(F.greatest(down, F.lit(1e-300))))
        lam = F.when(y == 1, dens / F.greatest(up, F.lit(1e-300))).otherwise(-dens / F.greatest(down, F.lit(1e-300)))
        return ll, lam, lam * (e + lam)
    raise ValueError(f"unknown link {link}")


def _lasso_step(beta: np.ndarray, grad: np.ndarray, info: np.ndarray, C: float, penalized: np.ndarray) -> np.ndarray:
    """Minimise C (-g'd + d'Hd/2) + sum_j |beta_j + d_j| over d by coordinate descent."""
    p = len(beta)
    b = beta.copy()
    A = C * info
    lin = -C * grad - A @ beta  # objective in b: 0.5 b'A b + lin'b + |b|_1 (+ const)
    for _ in range(1000):
        old = b.copy()
        for j in range(p):
            if A[j, j] <= 0:
                continue
            r = lin[j] + A[j] @ b - A[j, j] * b[j]
            if penalized[j]:
                b[j] = -np.sign(r) * max(abs(r) - 1.0, 0.0) / A[j, j]
            else:
                b[j] = -r / A[j, j]
        if np.max(np.abs(b - old)) < 1e-13:
            break
    return b - beta


@dataclass
class _Spec:
    mask: Column | None = None
    penalty: str | None = None
    C: float = 1.0


def fit_binary_many(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    link: str = "logit",
    specs: Sequence[_Spec] | None = None,
    intercept: bool = True,
    scale: bool = True,
    max_iter: int = 50,
    tol: float = 1e-9,
) -> list[GlmFit]:
    """Fit one binary GLM per spec, all in the same aggregate passes.

    Rows with a NULL outcome or feature are dropped. With ``scale`` the
    features are centred and scaled internally for conditioning and the
    coefficients and covariance are mapped back to the original columns
    (penalised fits always use the columns as given).
    """
    specs = list(specs or [_Spec()])
    xs = list(xs)
    cols = [F.col(y).cast("double").alias("__y")] + [F.col(x).cast("double").alias(f"__x{i}") for i, x in enumerate(xs)]
    mask_cols = [(s.mask if s.mask is not None else F.lit(True)).alias(f"__m{k}") for k, s in enumerate(specs)]
    design = df.select(*cols, *mask_cols).dropna(subset=["__y"] + [f"__x{i}" for i in range(len(xs))])
    design = design.persist()
    try:
        use_scale = scale and all(s.penalty is None for s in specs)
        first = design.agg(*[F.avg(f"__x{i}").alias(f"m{i}") for i in range(len(xs))],
                           *[F.stddev_pop(f"__x{i}").alias(f"s{i}") for i in range(len(xs))],
                           *[F.count_if(F.col(f"__m{k}")).alias(f"n{k}") for k in range(len(specs))],
                           *[F.sum(F.when(F.col(f"__m{k}"), F.col("__y"))).alias(f"d{k}") for k in range(len(specs))]).first()
        mean = np.array([first[f"m{i}"] or 0.0 for i in range(len(xs))]) if (use_scale and intercept) else np.zeros(len(xs))
        sd = np.array([first[f"s{i}"] or 1.0 for i in range(len(xs))]) if use_scale else np.ones(len(xs))
        sd[sd == 0] = 1.0
        zs = [((F.col(f"__x{i}") - F.lit(float(mean[i]))) / F.lit(float(sd[i]))).alias(f"__z{i}") for i in range(len(xs))]
        zdesign = design.select("__y", *[F.col(f"__m{k}") for k in range(len(specs))], *zs)
        feat_names = ([None] if intercept else []) + [f"__z{i}" for i in range(len(xs))]
        p = len(feat_names)
        penalized = np.array(([False] if intercept else []) + [True] * len(xs))

        def fcol(j: int) -> Column:
            return F.lit(1.0) if feat_names[j] is None else F.col(feat_names[j])

        def evaluate(betas: list[np.ndarray]):
            if link == "logit":
                names = [f"__f{j}" for j in range(p)]
                rows = zdesign.select("__y", *[fcol(j).alias(n) for j, n in enumerate(names)], *[f"__m{k}" for k in range(len(betas))])
                return logit_sums(rows, "__y", names, betas, [f"__m{k}" for k in range(len(betas))])
            etas = []
            for k, b in enumerate(betas):
                eta = F.lit(0.0)
                for j in range(p):
                    eta = eta + F.lit(float(b[j])) * fcol(j)
                etas.append(eta.alias(f"__e{k}"))
            step1 = zdesign.select("*", *etas)
            terms = []
            for k in range(len(betas)):
                ll, sc, w = _row_terms(link, F.col("__y"), F.col(f"__e{k}"))
                m = F.col(f"__m{k}")
                terms += [F.when(m, ll).alias(f"__l{k}"), F.when(m, sc).alias(f"__s{k}"), F.when(m, w).alias(f"__w{k}")]
            fnames = [f"__f{j}" for j in range(p)]
            step2 = step1.select(*[fcol(j).alias(fnames[j]) for j in range(p)], *terms)
            groups = [(f"__w{k}", f"__s{k}", f"__l{k}") for k in range(len(betas))]
            return partition_sums(step2, fnames, groups)

        def objective(k: int, ll: float, b: np.ndarray) -> float:
            s = specs[k]
            if s.penalty is None:
                return -ll
            slopes = b[penalized]
            pen = np.sum(np.abs(slopes)) if s.penalty == "l1" else 0.5 * np.sum(slopes ** 2)
            return s.C * (-ll) + pen

        betas = []
        for k in range(len(specs)):
            n_k, d_k = first[f"n{k}"] or 0, first[f"d{k}"] or 0.0
            rate = min(max(d_k / n_k, 1e-6), 1 - 1e-6) if n_k else 0.5
            b = np.zeros(p)
            if intercept:
                b[0] = math.log(rate / (1 - rate)) if link == "logit" else D.normal_quantile(rate)
            betas.append(b)
        stats = evaluate(betas)
        done = [False] * len(specs)
        iters = 0
        for it in range(max_iter):
            iters = it + 1
            steps = []
            for k, s in enumerate(specs):
                ll, g, H = stats[k]
                if done[k]:
                    steps.append(np.zeros(p))
                    continue
                if s.penalty == "l1":
                    step = _lasso_step(betas[k], g, H, s.C, penalized)
                elif s.penalty == "l2":
                    R = np.diag(penalized.astype(float))
                    step = np.linalg.lstsq(s.C * H + R, s.C * g - R @ betas[k], rcond=None)[0]
                else:
                    step = np.linalg.lstsq(H, g, rcond=None)[0]
                steps.append(step)
            scale_f = [1.0] * len(specs)
            cand = [betas[k] + steps[k] for k in range(len(specs))]
            cstats = evaluate(cand)
            stalled: set[int] = set()
            for _ in range(8):
                worse = []
                for k in range(len(specs)):
                    if done[k] or k in stalled:
                        continue
                    old_obj = objective(k, stats[k][0], betas[k])
                    if objective(k, cstats[k][0], cand[k]) > old_obj + 1e-10 * (1 + abs(old_obj)):
                        worse.append(k)
                if not worse:
                    break
                for k in worse:
                    scale_f[k] /= 2.0
                    cand[k] = betas[k] + scale_f[k] * steps[k]
                cstats = evaluate(cand)
            for k in range(len(specs)):
                if done[k]:
                    continue
                old_obj = objective(k, stats[k][0], betas[k])
                new_obj = objective(k, cstats[k][0], cand[k])
                if new_obj > old_obj + 1e-10 * (1 + abs(old_obj)):
                    done[k] = True  # no further decrease possible along the Newton direction
                    continue
                move = np.max(np.abs(cand[k] - betas[k])) if p else 0.0
                betas[k], stats[k] = cand[k], cstats[k]
                if move < tol or abs(old_obj - new_obj) < 1e-12 * (1 + abs(new_obj)):
                    done[k] = True
            if all(done):
                break
        fits = []
        A = np.eye(p)
        c0 = np.zeros(p)
        if intercept and use_scale:
            # Map b_z to original columns: slope_j = bz_j / sd_j, intercept = bz_0 - sum bz_j mean_j / sd_j.
            A = np.zeros((p, p))
            A[0, 0] = 1.0
            for j in range(len(xs)):
                A[j + 1, j + 1] = 1.0 / sd[j]
                A[0, j + 1] = -mean[j] / sd[j]
        elif use_scale:
            A = np.diag(1.0 / sd)
        names = ([INTERCEPT] if intercept else []) + xs
        for k, s in enumerate(specs):
            ll, g, H = stats[k]
            b = A @ betas[k] + c0
            cov = None
            if s.penalty is None:
                try:
                    cz = np.linalg.inv(H)
                    cov = (A @ cz @ A.T).tolist()
                except np.linalg.LinAlgError:
                    cov = None
            n_k, d_k = int(first[f"n{k}"] or 0), float(first[f"d{k}"] or 0.0)
            ll0 = None
            if n_k and 0 < d_k < n_k:
                r0 = d_k / n_k
                ll0 = d_k * math.log(r0) + (n_k - d_k) * math.log(1 - r0)
            fits.append(GlmFit(names, [float(v) for v in b], cov, link, n_k, float(ll), ll0, iters, done[k]))
        return fits
    finally:
        design.unpersist()


def fit_binary(df: DataFrame, y: str, xs: Sequence[str], link: str = "logit", intercept: bool = True,
               penalty: str | None = None, C: float = 1.0, mask: Column | None = None, **kw) -> GlmFit:
    return fit_binary_many(df, y, xs, link, [_Spec(mask, penalty, C)], intercept=intercept, **kw)[0]


def Spec(mask: Column | None = None, penalty: str | None = None, C: float = 1.0) -> _Spec:
    return _Spec(mask, penalty, C)


def wald_test(fit: GlmFit, terms: Sequence[str]) -> tuple[float | None, float | None]:
    """Joint Wald chi-square that the listed coefficients are all zero, and its p-value."""
    if fit.cov is None:
        return None, None
    idx = [fit.terms.index(t) for t in terms]
    b = np.array([fit.coef[i] for i in idx])
    V = np.array(fit.cov)[np.ix_(idx, idx)]
    w = float(b @ np.linalg.solve(V, b))
    return w, D.chi2_upper(w, len(idx))


@dataclass
class OlsFit:
    terms: list[str]
    coef: list[float]
    std_error: list[float | None]
    n: int
    sse: float
    sst: float
    dof: int

    @property
    def r2(self) -> float | None:
        return 1.0 - self.sse / self.sst if self.sst > 0 else None

    def predict(self, columns: dict[str, Column] | None = None) -> Column:
        return linear_predictor(self.terms, self.coef, columns)

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = []
        for t, b, s in zip(self.terms, self.coef, self.std_error):
            tt = b / s if s not in (None, 0.0) else None
            rows.append((t, float(b), s, tt, D.student_t_two_sided(tt, self.dof) if tt is not None else None, self.n, self.r2))
        return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_stat double, p_value double, n bigint, r2 double")

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(t, float(b), s) for t, b, s in zip(self.terms, self.coef, self.std_error)]
        spark.createDataFrame(rows, "term string, estimate double, std_error double").coalesce(1).write.mode("errorifexists").parquet(path)


def gram(df: DataFrame, y: str, features: dict[str, Column], mask: Column | None = None) -> tuple[np.ndarray, np.ndarray, float, float, int]:
    """One pass: X'X, X'y, sum y, sum y^2 and n over rows with all inputs non-null."""
    names = list(features)
    sel = df.select(F.col(y).cast("double").alias("__y"), *[features[n].cast("double").alias(f"__f{i}") for i, n in enumerate(names)],
                    (mask if mask is not None else F.lit(True)).alias("__m"))
    sel = sel.dropna().where(F.col("__m"))
    p = len(names)
    fnames = [f"__f{i}" for i in range(p)]
    sums = sel.select(*fnames, "__y", F.lit(1.0).alias("__one"), (F.col("__y") * F.col("__y")).alias("__yy"))
    # X'X with unit weights, X'y as the score column, and y'y in the scalar slot.
    (syy, xy, G), = partition_sums(sums, fnames, [("__one", "__y", "__yy")])
    agg = sel.agg(F.count(F.lit(1)).alias("n"), F.sum("__y").alias("sy")).first()
    return G, xy, float(agg["sy"] or 0.0), float(syy), int(agg["n"])


def fit_ols(df: DataFrame, y: str, xs: Sequence[str], intercept: bool = True, mask: Column | None = None,
            features: dict[str, Column] | None = None) -> OlsFit:
    """Least squares with classical standard errors (n - p degrees of freedom).

    Uses the minimum-norm solution when the Gram matrix is singular. The
    residual sum of squares is taken in a second exact pass.
    """
    feats: dict[str, Column] = {}
    if intercept:
        feats[INTERCEPT] = F.lit(1.0)
    for x in xs:
        feats[x] = (features or {}).get(x, F.col(x))
    G, xy, sy, syy, n = gram(df, y, feats, mask)
    b = np.linalg.lstsq(G, xy, rcond=None)[0]
    names = list(feats)
    # Residual and total sums of squares from the same pass: y'y - 2 b'X'y + b'X'X b, and y'y - (sum y)^2 / n.
    sse = max(float(syy - 2.0 * b @ xy + b @ G @ b), 0.0)
    sst = max(float(syy - sy * sy / n), 0.0) if n else 0.0
    p = len(names)
    dof = n - p
    se: list[float | None] = [None] * p
    if dof > 0:
        try:
            inv = np.linalg.inv(G)
            s2 = sse / dof
            se = [math.sqrt(max(v, 0.0) * s2) for v in np.diag(inv)]
        except np.linalg.LinAlgError:
            pass
    return OlsFit(names, [float(v) for v in b], se, n, sse, sst, dof)
