"""Amounts of money typed as free text (``$50M``, ``US$ 45 million``,
``CHF 60M``, ``£18m``, ``€30M``, ``¥2.1B``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.text import ref, sql_string, strip_ws_sql

# Currency marks and the ISO code each stands for, longest mark first.
CURRENCY_MARKS = [("US$", "USD"), ("$", "USD"), ("€", "EUR"), ("£", "GBP"), ("¥", "JPY"), ("CHF", "CHF")]
# Scale words after the number and their factors.
SCALE_WORDS = [("billion", 1e9), ("bn", 1e9), ("b", 1e9), ("million", 1e6), ("mn", 1e6), ("m", 1e6),
               ("thousand", 1e3), ("k", 1e3)]

_AMOUNT_RE = r"^(US\$|\$|€|£|¥|CHF)\s*([0-9]+(?:[.,][0-9]+)*)\s*([A-Za-z]*)$"


def currency_sql(x: str) -> str:
    mark = f"regexp_extract({strip_ws_sql(x)}, {sql_string(_AMOUNT_RE)}, 1)"
    cases = " ".join(f"WHEN {mark} = {sql_string(m)} THEN {sql_string(code)}" for m, code in CURRENCY_MARKS)
    return f"CASE {cases} END"


def amount_sql(x: str) -> str:
    s = strip_ws_sql(x)
    number = f"regexp_extract({s}, {sql_string(_AMOUNT_RE)}, 2)"
    # A comma before a group of three digits separates thousands, any other one decimals.
    number = f"regexp_replace({number}, {sql_string(',(?=[0-9]{3}(?![0-9]))')}, '')"
    number = f"try_cast(replace({number}, ',', '.') AS DOUBLE)"
    word = f"lower(regexp_extract({s}, {sql_string(_AMOUNT_RE)}, 3))"
    scales = " ".join(f"WHEN {word} = {sql_string(w)} THEN {f!r}D" for w, f in SCALE_WORDS)
    return (f"CASE WHEN {s} RLIKE {sql_string(_AMOUNT_RE)} THEN "
            f"{number} * CASE WHEN {word} = '' THEN 1.0D {scales} END END")


def currency(c: str) -> Column:
    """ISO code of the currency an amount is written in, or null."""
    return F.expr(currency_sql(ref(c)))


def amount(c: str) -> Column:
    """The amount in currency units (``$2.5B`` -> 2.5e9), or null when the text
    is not a currency mark, a number and an optional scale word
    (``undisclosed``, ``up to $300M``)."""
    return F.expr(amount_sql(ref(c)))
