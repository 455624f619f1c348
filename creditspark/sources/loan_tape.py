"""Raw loan-tape CSV lines: parse into typed panel rows, or set aside with a reason.

Parsing is a pure projection over the line table (split, trim, validate,
cast), so it runs map-side with no shuffle, and reparsing the same lines gives
the same rows. A line is bad when it has other than 28 fields, lacks its key,
or holds a value that does not parse as its column's type; every other
non-blank, non-header line becomes a panel row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditspark.sources.tables import PANEL_FIELDS

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NULL_TOKENS = ["", "na", "nan"]  # compared after trimming and lower-casing


def _token(arr: Column, i: int) -> Column:
    raw = F.regexp_replace(F.element_at(arr, i + 1), r"^\s+|\s+$", "")
    return F.when(F.lower(raw).isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(raw)


def _state(tok: Column) -> Column:
    s = F.upper(F.trim(F.regexp_replace(tok, r'^"(.*)"$', "$1")))
    return F.when(s != "", s)  # a quoted "NA" is a code, not a missing value


def tokenised(lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return dropped, split into trimmed fields; blank and header lines removed."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    out = lines.select("file_name", "line_no", "line", text.alias("__text"))
    out = out.where(F.col("__text").rlike(r"\S")).withColumn("__fields", F.split("__text", ",", -1))
    return out.where(F.trim(F.element_at("__fields", 1)) != "id")


def _typed(fields: Column) -> tuple[dict[str, Column], Column]:
    values: dict[str, Column] = {}
    bad = F.lit(False)
    for i, (name, dtype) in enumerate(PANEL_FIELDS):
        tok = _token(fields, i)
        if isinstance(dtype, T.StringType):
            values[name] = _state(tok)
            continue
        pattern = INTEGER_PATTERN if isinstance(dtype, (T.IntegerType, T.LongType)) else DOUBLE_PATTERN
        cast = tok.try_cast(dtype)
        ok = tok.isNull() | (tok.rlike(pattern) & cast.isNotNull())
        values[name] = F.when(ok, cast)
        bad = bad | ~ok
    return values, bad


def classify(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header line with its typed fields and ``reason`` (NULL for good lines)."""
    tok = tokenised(lines)
    f = F.col("__fields")
    values, bad = _typed(f)
    wrong_count = F.size(f) != len(PANEL_FIELDS)
    missing_key = _token(f, 0).isNull() | _token(f, 1).isNull()
    reason = F.when(wrong_count, "field_count").when(missing_key, "missing_key").when(bad, "bad_number")
    day = F.to_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1), "yyyy-MM-dd")
    return tok.select("file_name", "line_no", "line", day.alias("delivered_on"), *[v.alias(k) for k, v in values.items()], reason.alias("reason"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Good lines as typed rows: ``file_name, line_no, delivered_on`` and the 28 panel columns."""
    rows = classify(lines).where(F.col("reason").isNull())
    return rows.select("file_name", "line_no", "delivered_on", *[n for n, _ in PANEL_FIELDS])


def quarantine(lines: DataFrame) -> DataFrame:
    """Bad lines, unchanged, with the first reason that applies."""
    return classify(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
