"""Table access and the loan panel schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 28 documented loan panel columns, in delivery order, with their Spark types.
PANEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("time", T.IntegerType()),
    ("orig_time", T.IntegerType()),
    ("first_time", T.IntegerType()),
    ("mat_time", T.IntegerType()),
    ("res_time", T.IntegerType()),
    ("balance_time", T.DoubleType()),
    ("LTV_time", T.DoubleType()),
    ("interest_rate_time", T.DoubleType()),
    ("rate_time", T.DoubleType()),
    ("hpi_time", T.DoubleType()),
    ("gdp_time", T.DoubleType()),
    ("uer_time", T.DoubleType()),
    ("REtype_CO_orig_time", T.IntegerType()),
    ("REtype_PU_orig_time", T.IntegerType()),
    ("REtype_SF_orig_time", T.IntegerType()),
    ("investor_orig_time", T.IntegerType()),
    ("balance_orig_time", T.DoubleType()),
    ("FICO_orig_time", T.DoubleType()),
    ("LTV_orig_time", T.DoubleType()),
    ("Interest_Rate_orig_time", T.DoubleType()),
    ("state_orig_time", T.StringType()),
    ("hpi_orig_time", T.DoubleType()),
    ("default_time", T.IntegerType()),
    ("payoff_time", T.IntegerType()),
    ("status_time", T.IntegerType()),
    ("lgd_time", T.DoubleType()),
    ("recovery_res", T.DoubleType()),
]
PANEL_COLUMNS = [name for name, _ in PANEL_FIELDS]
PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])
DOUBLE_COLUMNS = [n for n, t in PANEL_FIELDS if isinstance(t, T.DoubleType)]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in double columns, so that NaN never compares or averages."""
    cols = columns if columns is not None else [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def clean_state(col: F.Column) -> F.Column:
    """Trim and upper-case a state code; an empty code becomes NULL."""
    s = F.upper(F.trim(col))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)
