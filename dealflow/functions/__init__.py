"""Column-level functions: expressions over one or a few columns."""

from dealflow.functions.dates import parse_deal_ts, parse_deal_ts_sql
from dealflow.functions.numbers import parse_number, parse_number_sql, round_tenths, round_tenths_sql
from dealflow.functions.text import (
    blank_flag,
    blank_flag_sql,
    blank_sentinel_sql,
    clean_sql,
    first_token_sql,
    guard_currency_sql,
    is_set_sql,
    ref,
    sql_string,
    strip_ws_sql,
    strip_zero_width_sql,
    title_case_if_lower_sql,
    truncate_sql,
    blank_sentinel,
    clean,
    first_token,
    guard_currency,
    is_set,
    strip_ws,
    strip_zero_width,
    title_case,
    title_case_if_lower,
    truncate,
)
from dealflow.functions.wrap import wrap_lines

__all__ = [
    "blank_flag", "blank_sentinel", "clean", "is_set",
    "parse_deal_ts", "parse_number", "round_tenths", "strip_ws",
    "title_case", "title_case_if_lower", "truncate", "wrap_lines",
]
