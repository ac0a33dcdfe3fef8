"""Numeric helpers: score parsing and correctly rounded decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.text import NUMBER_RE, ref, strip_ws_sql

# Veltkamp's splitting constant for doubles: 2**27 + 1.
_SPLITTER = "134217729.0D"


def parse_number_sql(x: str) -> str:
    s = strip_ws_sql(x)
    return f"CASE WHEN {s} RLIKE r'{NUMBER_RE}' THEN try_cast({s} AS DOUBLE) END"


def parse_number(c: str) -> Column:
    """The number written in a cell, or null.

    Accepts optional outer white space, an optional sign, digits with an
    optional point and fraction (or a point and digits) and an optional exponent.
    ``NaN``, ``inf``, ``7f`` and blanks are null: a bare ``try_cast`` would
    accept the first three.
    """
    return F.expr(parse_number_sql(ref(c)))


def round_tenths_sql(x: str) -> str:
    """SQL of ``round_tenths`` over the double expression ``x``."""
    v = f"CAST({x} AS DOUBLE)"
    p = f"({v} * 10.0D)"
    big = f"({_SPLITTER} * {v})"
    hi = f"({big} - ({big} - {v}))"
    lo = f"({v} - {hi})"
    err = f"(({hi} * 10.0D - {p}) + {lo} * 10.0D)"
    fl = f"CAST(floor({p}) AS DOUBLE)"
    half = f"(({p} - {fl}) = 0.5D)"
    tenths = (f"CASE WHEN {half} AND {err} > 0 THEN {fl} + 1.0D "
              f"WHEN {half} AND {err} < 0 THEN {fl} ELSE rint({p}) END")
    return f"CASE WHEN isnan({v}) OR abs({v}) >= 1e300D THEN {v} ELSE ({tenths}) / 10.0D END"


def round_tenths(c: str) -> Column:
    """Round a double column to one decimal exactly as Python's ``round(x, 1)``:
    the decision uses the double's exact binary value, and only exact halves
    go to the even neighbour.

    ``x * 10`` is rounded in floating point, so it can land on a half that the
    exact product is not on (32.15 is stored just below 32.15). The exact
    product is ``p + e`` where ``e`` is recovered with Dekker's error-free
    multiplication; ``e`` breaks the tie whenever ``p`` is a half.
    """
    return F.expr(round_tenths_sql(ref(c)))
