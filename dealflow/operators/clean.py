"""Cleaning operators: raw sheet rows -> the standard report table.

Each operator is a narrow ``DataFrame -> DataFrame`` projection: no shuffle,
no Python, one pass over the data. ``prepare_reports`` chains them in the order
the dashboard depends on (strip, then title-case, then blank placeholders, so
that a partner typed ``none`` becomes ``None`` and then "").
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, MapType, StringType, StructType

from dealflow.functions import (
    blank_flag_sql,
    blank_sentinel_sql,
    clean_sql,
    first_token_sql,
    guard_currency_sql,
    parse_deal_ts_sql,
    parse_number_sql,
    ref,
    strip_zero_width_sql,
    title_case_if_lower_sql,
    truncate_sql,
    wrap_lines,
)
from dealflow.schema import (
    ALTERNATIVE_HEADERS,
    MODALITIES,
    MODALITY_COLUMNS,
    PARTNER_COLS,
    RENAMES,
    SHEET_HEADERS,
    TEXT_COLS,
    modality_column,
)

# Columns of the report table that aren't text.
TYPED_COLS = ("report_id", "entered_at", "deal_ts", "deal_date")


def _snake(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def _rename_target(name: str) -> str:
    """Standard name of a column given under a sheet header, an alternative
    workbook header, a modality's label or its raw snake_case name; unknown
    names are kept."""
    if name in MODALITIES:
        return modality_column(name)
    if name in SHEET_HEADERS:
        name = SHEET_HEADERS[name]
    elif name in ALTERNATIVE_HEADERS:
        name = ALTERNATIVE_HEADERS[name]
    raw = _snake(name)
    if raw in RENAMES:
        return RENAMES[raw]
    if raw in RENAMES.values():
        return raw
    return name


def rename_columns(df: DataFrame) -> DataFrame:
    """Map sheet headers to the standard column names, keeping values, the
    column order and every other column. Raises if two columns would end up
    with the same name, naming them."""
    targets = [_rename_target(c) for c in df.columns]
    seen: dict[str, str] = {}
    for src, dst in zip(df.columns, targets):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both map to {dst!r}")
        seen[dst] = src
    return df.selectExpr(*[f"{ref(s)} AS {ref(t)}" for s, t in zip(df.columns, targets)])


def parse_dates(df: DataFrame, col: str = "date_raw", fmt: str | None = None) -> DataFrame:
    """Add ``deal_ts`` (timestamp without zone) and ``deal_date`` right after the
    raw date column; unreadable dates give nulls. Dates are ISO unless ``fmt``
    names another Spark datetime pattern."""
    out = []
    for c in df.columns:
        if c in ("deal_ts", "deal_date"):
            continue
        out.append(ref(c))
        if c == col:
            ts = parse_deal_ts_sql(ref(c), fmt)
            out.append(f"{ts} AS deal_ts")
            out.append(f"CAST({ts} AS DATE) AS deal_date")
    return df.selectExpr(*out)


def clean_text(df: DataFrame, cols=TEXT_COLS) -> DataFrame:
    """Null becomes "" and outer Unicode white space is stripped, in the text
    columns that exist."""
    return _map_columns(df, cols, clean_sql)


def title_case_names(df: DataFrame, cols=PARTNER_COLS) -> DataFrame:
    """Title-case partner names typed entirely in lower case."""
    return _map_columns(df, cols, title_case_if_lower_sql)


def _map_columns(df: DataFrame, cols, sql) -> DataFrame:
    """Apply the SQL builder ``sql`` to the listed columns that exist, keeping
    the others and the column order, in one projection."""
    present = set(cols)
    return df.selectExpr(*[f"{sql(ref(c))} AS {ref(c)}" if c in present else ref(c) for c in df.columns])


def _string_cols(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def blank_sentinels(df: DataFrame, exclude=("date_raw",), flags=()) -> DataFrame:
    """In every string column but ``exclude``, null and placeholder cells
    become "". Columns in ``flags`` also lose zero numbers and ``false`` in any
    case."""
    strings = set(_string_cols(df)) - set(exclude)
    flag_set = set(flags)
    out = []
    for c in df.columns:
        if c in flag_set and c in strings:
            out.append(f"{blank_flag_sql(ref(c))} AS {ref(c)}")
        elif c in strings:
            out.append(f"{blank_sentinel_sql(ref(c))} AS {ref(c)}")
        else:
            out.append(ref(c))
    return df.selectExpr(*out)


def guard_currency(df: DataFrame, cols=TEXT_COLS) -> DataFrame:
    """Put a zero-width space after every ``$`` of the text columns."""
    return _map_columns(df, cols, guard_currency_sql)


def strip_zero_width(df: DataFrame, cols=None) -> DataFrame:
    """Remove every zero-width space from the given (default: all) string
    columns."""
    return _map_columns(df, cols if cols is not None else _string_cols(df), strip_zero_width_sql)


def _as_text(df: DataFrame, keep: set[str]) -> DataFrame:
    """Numbers, flags and dates outside ``keep`` as text, as a sheet shows them."""
    def shown(f):
        if f.name in keep or isinstance(f.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)):
            return ref(f.name)
        text = f"CAST({ref(f.name)} AS STRING)"
        return f"{f'initcap({text})' if isinstance(f.dataType, BooleanType) else text} AS {ref(f.name)}"

    return df.selectExpr(*map(shown, df.schema.fields))


def prepare_reports(raw: DataFrame, guard: bool = False, keep=("date_raw",), date_format: str | None = None) -> DataFrame:
    """Clean raw sheet rows into the standard report table.

    Steps, in order: rename headers; parse the date into ``deal_ts`` and
    ``deal_date``; default and strip the eleven text columns; optionally guard
    dollar signs; title-case all-lower-case partner names; blank placeholder
    cells in every string column except those in ``keep`` (scores and
    modality flags also lose zero numbers and ``false``). Unknown columns pass
    through as text. One output row per input row.
    """
    df = parse_dates(_as_text(rename_columns(raw), {*TYPED_COLS, *keep}), fmt=date_format)
    text = set(TEXT_COLS)
    flags = {"score", *MODALITY_COLUMNS}
    strings = set(_string_cols(df)) - set(keep)
    out = []
    for c in df.columns:
        if c in text:
            e = clean_sql(ref(c))
            if guard:
                e = guard_currency_sql(e)
            if c in PARTNER_COLS:
                e = title_case_if_lower_sql(e)
            out.append(f"{blank_sentinel_sql(e)} AS {ref(c)}")
        elif c in flags and c in strings:
            out.append(f"{blank_flag_sql(ref(c))} AS {ref(c)}")
        elif c in strings:
            out.append(f"{blank_sentinel_sql(ref(c))} AS {ref(c)}")
        else:
            out.append(ref(c))
    return df.selectExpr(*out)


def parse_score(df: DataFrame, col: str = "score", out: str = "score_value") -> DataFrame:
    """Add the numeric value of the score text, null unless it is a plain
    decimal number."""
    return df.withColumn(out, F.expr(parse_number_sql(ref(col))))


def first_token(df: DataFrame, col: str = "diseases", out: str = "first_disease", sep: str = ";") -> DataFrame:
    """Add the first item of a delimited list, untrimmed."""
    return df.withColumn(out, F.expr(first_token_sql(ref(col), sep)))


def truncate_text(df: DataFrame, col: str = "summary", out: str = "summary_short", n: int = 300) -> DataFrame:
    """Add the text cut to ``n`` characters plus ``...`` when longer."""
    return df.withColumn(out, F.expr(truncate_sql(ref(col), n)))


def wrap_text(df: DataFrame, col: str = "summary", out: str = "hover_summary", width: int = 50,
              n: int = 300, sep: str = "<br>") -> DataFrame:
    """Add the text, cut as in ``truncate_text``, wrapped greedily into lines of
    at most ``width`` characters joined with ``sep``."""
    return df.withColumn(out, wrap_lines(F.expr(truncate_sql(ref(col), n)), width, sep))
