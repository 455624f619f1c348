"""Column expressions: links, clipping, safe arithmetic and information measures.

All are built from ``pyspark.sql.functions`` so they run JVM-side inside
whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-15  # probability clipping used by log loss and entropy


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_double() -> Column:
    return F.lit(None).cast("double")


def safe_div(a, b) -> Column:
    """``a / b`` as double, NULL for a zero or NULL divisor (never raises under ANSI)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def clip(c, lo=None, hi=None) -> Column:
    """Floor at ``lo`` and cap at ``hi``; NULL stays NULL (unlike least/greatest)."""
    x = col(c)
    out = x
    if lo is not None:
        out = F.when(x.isNull(), x).when(x < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out.isNull(), out).when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def inv_logit(eta) -> Column:
    """Logistic function, stable for large |eta| (no exp overflow)."""
    e = col(eta)
    pos = F.lit(1.0) / (F.lit(1.0) + F.exp(-e))
    neg = F.exp(e) / (F.lit(1.0) + F.exp(e))
    return F.when(e >= 0, pos).otherwise(neg)


def logit(p) -> Column:
    x = col(p)
    return F.log(x / (F.lit(1.0) - x))


def normal_cdf(x) -> Column:
    """Standard normal distribution function to double precision.

    Hart's rational approximation as set out by West (2005), "Better
    approximations to cumulative normal functions": a degree-6/7 rational
    function times the Gaussian density below |x| = 7.07, a continued
    fraction above, 0 beyond 37. Relative error is below 1e-12 for
    |x| < 7.07 and about 1e-8 in the far tail.
    """
    z = col(x)
    a = F.abs(z)
    e = F.exp(-a * a / 2.0)
    # Numerator and denominator coefficients of the rational part (highest degree first).
    num = [3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
           112.079291497871, 221.213596169931, 220.206867912376]
    den = [8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
           296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752]
    p = F.lit(num[0])
    for c in num[1:]:
        p = p * a + F.lit(c)
    q = F.lit(den[0])
    for c in den[1:]:
        q = q * a + F.lit(c)
    near = e * p / q
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    far = e / cf / F.lit(2.506628274631)
    tail = F.when(a > 37.0, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)
    return F.when(z.isNull(), null_double()).when(z > 0, F.lit(1.0) - tail).otherwise(tail)


def normal_pdf(x) -> Column:
    z = col(x)
    return F.exp(-z * z / 2.0) / F.lit(2.5066282746310002)


def clip_prob(p, eps: float = EPS) -> Column:
    return F.least(F.greatest(col(p), F.lit(eps)), F.lit(1.0 - eps))


def cross_entropy(p, y) -> Column:
    """Per-row ``-ln p`` for an event and ``-ln(1 - p)`` otherwise."""
    pc = col(p)
    return F.when(col(y) == 1, -F.log(pc)).otherwise(-F.log1p(-pc))


def binary_entropy(p) -> Column:
    """Binary entropy in nats."""
    pc = col(p)
    return -(pc * F.log(pc) + (F.lit(1.0) - pc) * F.log1p(-pc))


def information_bits(p) -> Column:
    return -F.log2(col(p))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def normal_quantile(p) -> Column:
    """Inverse of the standard normal distribution function; NULL unless 0 < p < 1.

    Starts from the rational formula 26.2.23 of Abramowitz and Stegun for the
    lower tail, within 0.00045, and refines it with two Halley steps. The steps
    are a fold over an array, so the distribution function appears once.
    """
    x = col(p)
    tail = F.when((x > 0) & (x < 1), F.least(x, F.lit(1.0) - x))
    start = bound(F.sqrt(-2.0 * F.log(tail)), lambda t: (2.515517 + t * (0.802853 + t * 0.010328)) / (1.0 + t * (1.432788 + t * (0.189269 + t * 0.001308))) - t)

    def refine(z: Column, target: Column) -> Column:
        return bound((normal_cdf(z) - target) / normal_pdf(z), lambda u: z - u / (1.0 + z * u / 2.0))

    low = F.aggregate(F.array(tail, tail), start, refine)
    return F.when(x > 0.5, -low).otherwise(low)
