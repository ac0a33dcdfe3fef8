"""Deal date parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.text import ref, sql_string, strip_ws_sql

# ISO calendar date, optionally followed by a space or ``T`` and a time with an
# optional fraction. Year 0000 does not exist in the Gregorian calendar.
ISO_DATE_TIME_RE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def parse_deal_ts_sql(x: str, fmt: str | None = None) -> str:
    s = strip_ws_sql(x)
    if fmt is not None:
        return f"to_timestamp_ntz(try_to_timestamp({s}, {sql_string(fmt)}))"
    return f"CASE WHEN {s} RLIKE r'{ISO_DATE_TIME_RE}' THEN try_cast({s} AS TIMESTAMP_NTZ) END"


def parse_deal_ts(c: str, fmt: str | None = None) -> Column:
    """Timestamp (no time zone) of a typed date; null unless the text, outer
    white space ignored, is a valid ISO date with an optional time.

    The shape is checked first so that other layouts (``DD/MM/YYYY``) are never
    guessed; ``try_cast`` then rejects impossible days such as ``2024-02-30``.
    A sheet kept in another layout can name it with a Spark datetime pattern
    ``fmt`` (``dd/MM/yyyy``); text that does not fit it is null.
    """
    return F.expr(parse_deal_ts_sql(ref(c), fmt))
