"""PD modelling features: economic, age and vintage terms, exclusions and the time split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditspark.functions.columns import clip, safe_div
from creditspark.functions.credit import THIN_REGIONS, annuity, equity, period_rate, property_value, scheduled_balance
from creditspark.sources.tables import PANEL_COLUMNS

FEATURE_COLUMNS = [
    "annuity", "balance_scheduled_time", "property_orig_time", "cep_time", "equity_time",
    "age", "age_1", "age_1f", "age2", "vintage", "vintage2",
]
# Panel columns that the features, the exclusions and the split are made from.
FEATURE_INPUTS = [
    "id", "time", "orig_time", "first_time", "mat_time", "balance_time", "LTV_time", "interest_rate_time", "gdp_time",
    "balance_orig_time", "FICO_orig_time", "LTV_orig_time", "state_orig_time", "default_time",
]
SPLIT_THRESHOLD = 26


def economic_features(df: DataFrame) -> DataFrame:
    """Annuity, scheduled balance, origination property value, liquidity and equity."""
    r = period_rate("interest_rate_time")
    term = F.col("mat_time") - F.col("orig_time")
    elapsed = F.col("time") - F.col("orig_time")
    out = df.withColumns({
        "annuity": annuity(r, F.col("balance_orig_time"), term),
    })
    out = out.withColumns({
        "balance_scheduled_time": scheduled_balance(r, F.col("balance_orig_time"), F.col("annuity"), elapsed),
        "property_orig_time": property_value(F.col("balance_orig_time"), F.col("LTV_orig_time")),
    })
    return out.withColumns({
        "cep_time": safe_div(F.col("balance_scheduled_time") - F.col("balance_time"), F.col("property_orig_time")),
        "equity_time": equity("LTV_time"),
    })


def age_vintage_features(df: DataFrame, age_cap: int = 40, vintage_range: tuple[int, int] = (0, 30)) -> DataFrame:
    """Loan age since first observation (capped) and vintage (clipped origination period)."""
    since = F.col("time") - F.col("first_time")
    out = df.withColumns({
        "age": F.least(since + 1, F.lit(age_cap)),
        "age_1": F.least(since, F.lit(age_cap - 1)),
        "vintage": clip(F.col("orig_time"), vintage_range[0], vintage_range[1]),
    })
    return out.withColumns({
        "age_1f": F.greatest(F.col("age_1"), F.lit(1)),
        "age2": F.col("age") * F.col("age"),
        "vintage2": F.col("vintage") * F.col("vintage"),
    })


def exclude_regions(df: DataFrame, column: str = "state_orig_time", regions: Sequence[str] = THIN_REGIONS) -> DataFrame:
    """Drop rows of thin regions; rows with a missing region stay."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(regions)))


def split_by_time(df: DataFrame, threshold: int = SPLIT_THRESHOLD, column: str = "time") -> DataFrame:
    """Out-of-time split column: ``train`` up to ``threshold``, ``test`` after."""
    return df.withColumn("split", F.when(F.col(column) <= threshold, F.lit("train")).otherwise(F.lit("test")))


def feature_rows(panel: DataFrame) -> DataFrame:
    """Rows usable for PD features, before the region exclusion.

    Drops rows with a missing outcome, LTV or FICO, derives all features and
    drops rows whose liquidity or equity cannot be computed.
    """
    base = panel.where(F.col("default_time").isNotNull() & F.col("LTV_time").isNotNull() & F.col("FICO_orig_time").isNotNull())
    feats = age_vintage_features(economic_features(base))
    return feats.where(F.col("cep_time").isNotNull() & F.col("equity_time").isNotNull())


def pd_feature_panel(panel: DataFrame, threshold: int = SPLIT_THRESHOLD) -> DataFrame:
    """The PD modelling panel: features, thin-region exclusion and the split column. ``panel`` needs only ``FEATURE_INPUTS``."""
    out = split_by_time(exclude_regions(feature_rows(panel)), threshold)
    return out.select(*[c for c in PANEL_COLUMNS if c in panel.columns], *FEATURE_COLUMNS, "split")
