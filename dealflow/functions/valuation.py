"""Stated values as a currency code and an amount, for converting between
currencies. Unlike ``money``, any three-letter code counts, in any case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.functions.text import strip_ws

SIGNS = {"$": "USD", "US$": "USD", "€": "EUR", "£": "GBP", "¥": "JPY"}
SCALES = {"": 1.0, "k": 1e3, "m": 1e6, "b": 1e9, "thousand": 1e3, "million": 1e6, "billion": 1e9}
STATED = r"(?U)^(\$|[Uu][Ss]\$|€|£|¥|[A-Za-z]{3})\s*([0-9][0-9,]*(?:\.[0-9]*)?|\.[0-9]+)\s*((?i:k|m|b|thousand|million|billion)?)$"


def stated_value(col: str) -> Column:
    """``currency`` and ``amount`` of a text that is wholly a currency, a number
    and perhaps a scale (``US$ 45 million``, ``eur 2,5M``), else null. A comma
    before exactly three digits groups thousands, any other marks decimals."""
    part = [F.regexp_extract(strip_ws(col), STATED, i) for i in (1, 2, 3)]
    code, scale = F.upper(part[0]), F.lower(part[2])
    signs = F.create_map(*[F.lit(x) for pair in SIGNS.items() for x in pair])
    scales = F.create_map(*[F.lit(x) for pair in SCALES.items() for x in pair])
    number = F.replace(F.regexp_replace(part[1], ",(?=[0-9]{3}(?![0-9]))", ""), F.lit(","), F.lit("."))
    amount = number.try_cast("double") * scales[scale]
    stated = F.struct(F.coalesce(signs[code], code).alias("currency"), amount.alias("amount"))
    return F.when(amount.isNotNull(), stated)
