"""Greedy line wrapping of hover summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wrap_lines(c: Column | str, width: int = 50, sep: str = "<br>") -> Column:
    """Break text greedily at white space and after hyphens into lines of at
    most ``width`` characters, joined with ``sep``. Longer words are split.
    "" stays ""."""
    text = F.ltrim(F.regexp_replace(c, r"\s", " "))
    line = rf"(\S(?:.{{0,{width - 2}}}\S)?)(?:\s+|(?<=-)(?=\S)|\z)|(\S{{{width}}})"
    mark = sep.replace("\\", "\\\\").replace("$", "\\$")
    lines = F.regexp_replace(text, line, f"$1$2{mark}")
    return F.left(lines, F.greatest(F.length(lines) - len(sep), F.lit(0)))
