"""Row filters of a dashboard query: date range, modality flags, text search.

All are plain ``where`` clauses on built-in expressions, so Catalyst combines
them into one filter and pushes the date bounds into the Parquet scan of a
snapshot table.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.functions import is_set
from dealflow.schema import MODALITIES, SEARCH_COLS, modality_column


def _as_date(value):
    if value is None or isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def filter_date_range(df: DataFrame, start=None, end=None, col: str = "deal_date") -> DataFrame:
    """Keep rows whose day lies in ``[start, end]``, both ends inclusive.
    Undated rows never pass; a reversed range keeps nothing.

    On a snapshot partitioned by ``month`` the same bounds are also put on
    the month column, so whole month partitions are skipped when reading.
    """
    cond = F.col(col).isNotNull()
    by_month = "month" in df.columns and col == "deal_date"
    if start is not None:
        cond = cond & (F.col(col) >= _as_date(start))
        if by_month:
            cond = cond & (F.col("month") >= F.trunc(_as_date(start), "month"))
    if end is not None:
        cond = cond & (F.col(col) <= _as_date(end))
        if by_month:
            cond = cond & (F.col("month") <= F.trunc(_as_date(end), "month"))
    if by_month:
        cond = cond & F.col("month").isNotNull()
    return df.where(cond)


def dated(df: DataFrame) -> DataFrame:
    """Reports with a readable deal day: the input of every deal computation."""
    return filter_date_range(df)


def undated_reports(df: DataFrame) -> DataFrame:
    """Reports that every date filter drops, for a quarantine listing."""
    return df.where(F.col("deal_date").isNull()).select("report_id", "date_raw", "title", "entered_at")


def modality_condition(selected) -> Column | None:
    """True when any selected modality flag is set; None when nothing is
    selected. Labels must match the master list exactly."""
    labels = [m for m in (selected or ()) if m in MODALITIES]
    if not selected:
        return None
    if not labels:
        return F.lit(False)
    return reduce(or_, [is_set(modality_column(m)) for m in labels])


def filter_modalities(df: DataFrame, selected=()) -> DataFrame:
    """Keep rows where any selected modality flag is non-empty after stripping
    outer white space. No selection means no filter; selecting RNA does not
    select mRNA."""
    cond = modality_condition(selected)
    if cond is None:
        return df
    present = [m for m in selected if modality_column(m) in df.columns]
    if len(present) != len([m for m in selected if m in MODALITIES]):
        missing = [m for m in selected if m in MODALITIES and modality_column(m) not in df.columns]
        raise ValueError(f"modality columns missing: {missing}")
    return df.where(cond)


def search_condition(pattern: str, cols=SEARCH_COLS, regex: bool = True, available=None) -> Column:
    """True when the lower-cased pattern is found in any lower-cased column,
    each tested separately (a match never spans two columns). Regular
    expressions use Java syntax with Unicode character classes, like
    Python's ``re`` on text."""
    cols = [c for c in cols if available is None or c in available]
    needle = pattern.lower()
    if regex:
        tests = [F.lower(F.col(c)).rlike("(?U)" + needle) for c in cols]
    else:
        tests = [F.lower(F.col(c)).contains(needle) for c in cols]
    if not tests:
        return F.lit(False)
    return F.coalesce(reduce(or_, tests), F.lit(False))


def search_text(df: DataFrame, pattern: str | None, cols=SEARCH_COLS, regex: bool = True) -> DataFrame:
    """Keep rows matching a case-insensitive search over the search columns.
    An empty pattern means no filter; an invalid regular expression raises."""
    if not pattern:
        return df
    if regex:
        validate_pattern(df.sparkSession, pattern)
    return df.where(search_condition(pattern, cols, regex, available=set(df.columns)))


def valid_pattern(pattern: Column) -> Column:
    """True when the lower-cased pattern compiles as a regular expression in
    Spark's (Java) dialect; evaluated per row, so it also checks stored
    patterns."""
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"),
                             F.concat(F.lit("(?U)"), F.lower(pattern)))
    return compiled.isNotNull()


def validate_pattern(spark, pattern: str) -> None:
    """Raise ValueError if the pattern is not a valid regular expression."""
    ok = spark.range(1).select(valid_pattern(F.lit(pattern)).alias("ok")).first()["ok"]
    if not ok:
        raise ValueError(f"invalid search pattern {pattern!r}")


def drop_blank(df: DataFrame, col: str = "partner_a") -> DataFrame:
    """Remove rows whose value in ``col`` is ""."""
    return df.where(F.col(col) != "")
