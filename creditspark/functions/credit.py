"""Loan arithmetic as Column expressions: annuities, balances, equity, age and vintage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditspark.functions.columns import col, safe_div

PERIODS_PER_YEAR = 4  # quarterly panel: annual percent rate / (4 * 100) per period


def period_rate(annual_percent, periods_per_year: int = PERIODS_PER_YEAR) -> Column:
    return col(annual_percent) / F.lit(100.0 * periods_per_year)


def annuity(rate, principal, term) -> Column:
    """Level payment ``r B0 / (1 - (1+r)^-N)``; NULL for a zero divisor (r = 0 or N = 0) or NULL inputs."""
    r, b0, n = col(rate), col(principal), col(term)
    denom = F.lit(1.0) - F.pow(F.lit(1.0) + r, -n.cast("double"))
    return F.try_divide(r * b0, denom)


def scheduled_balance(rate, principal, payment, elapsed) -> Column:
    """Contract balance after ``k`` periods: ``B0 (1+r)^k - A ((1+r)^k - 1) / r``."""
    r, b0, a, k = col(rate), col(principal), col(payment), col(elapsed)
    g = F.pow(F.lit(1.0) + r, k.cast("double"))
    return b0 * g - F.try_divide(a * (g - F.lit(1.0)), r)


def property_value(principal, ltv_percent) -> Column:
    return safe_div(col(principal), col(ltv_percent) / F.lit(100.0))


def equity(ltv_percent) -> Column:
    return F.lit(1.0) - col(ltv_percent) / F.lit(100.0)


THIN_REGIONS = [
    # Region codes left out of PD modelling because they hold too few loans.
    "AL", "AK", "AR", "ND", "SD", "MT", "DE", "WV", "VT", "ME", "NE", "NH", "MS", "VI", "DC", "PR",
]
