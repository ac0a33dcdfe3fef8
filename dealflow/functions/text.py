"""Column expressions for report text.

Every function has two forms: ``*_sql(x)`` returns Spark SQL text over the SQL
expression ``x``, and the plain form returns a Column for a column name.
Operators that touch dozens of columns assemble the SQL text and hand the
whole projection to ``selectExpr`` in one call, which keeps plan building
cheap; all expressions are Spark built-ins and run inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealflow.schema import SENTINELS

# Every character Python's str.isspace() accepts: ASCII tab to carriage return,
# the four information separators U+001C-U+001F, space, U+0085, no-break space,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ZERO_WIDTH_SPACE = "\u200b"

# A split point before every cased letter that follows a character that is not
# a cased letter: the start of each word for title casing.
WORD_START_RE = r"(?<=\P{LC})(?=\p{LC})"
# A whole cell that is a decimal number, with no surrounding white space.
NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole cell that means "no" in a score or flag: a decimal number equal to
# zero (every digit before the exponent is 0), or false in any case.
ZERO_OR_FALSE_RE = r"^(?:(?i:false)|[+-]?(?:0+\.?0*|\.0+)(?:[eE][+-]?[0-9]+)?)$"


def sql_string(text: str) -> str:
    """A Spark SQL string literal for any text (non-ASCII as \\u escapes)."""
    out = []
    for ch in text:
        if ch == "'" or ch == "\\" or not (" " <= ch <= "~"):
            out.append(f"\\u{ord(ch):04x}" if ord(ch) < 0x10000 else ch)
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ref(name: str) -> str:
    """SQL reference to a column name."""
    return "`" + name.replace("`", "``") + "`"


_WS = sql_string(WHITESPACE)
_SENTINELS = "(" + ", ".join(sql_string(s) for s in SENTINELS) + ")"


def strip_ws_sql(x: str) -> str:
    return f"btrim({x}, {_WS})"


def clean_sql(x: str) -> str:
    return strip_ws_sql(f"coalesce({x}, '')")


def is_all_lower_sql(x: str) -> str:
    return f"(lower({x}) = {x} AND upper({x}) != {x})"


# Marks a word start for ``initcap``: a private-use character and a space.
_WORD_MARK = "\ue000 "


def title_case_sql(x: str) -> str:
    """Word starts are marked with a private-use character and a space, so
    ``initcap`` (which starts words only after spaces) capitalises each of
    them; the marks are then removed. Built-ins only, so the expression stays
    inside whole-stage code generation (a ``transform`` lambda would not).
    Letters take their title-case form, as Python's ``str.title`` does."""
    marked = f"regexp_replace({x}, r'{WORD_START_RE}', {sql_string(_WORD_MARK)})"
    return f"replace(initcap({marked}), {sql_string(_WORD_MARK)}, '')"


def title_case_if_lower_sql(x: str) -> str:
    return f"CASE WHEN {is_all_lower_sql(x)} THEN {title_case_sql(x)} ELSE {x} END"


def blank_sentinel_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} IN {_SENTINELS} THEN '' ELSE {x} END"


def blank_flag_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL OR {x} IN {_SENTINELS} OR {x} RLIKE r'{ZERO_OR_FALSE_RE}' "
            f"THEN '' ELSE {x} END")


def is_set_sql(x: str) -> str:
    return f"coalesce({strip_ws_sql(x)} != '', false)"


def guard_currency_sql(x: str) -> str:
    return f"replace({x}, '$', {sql_string('$' + ZERO_WIDTH_SPACE)})"


def strip_zero_width_sql(x: str) -> str:
    return f"replace({x}, {sql_string(ZERO_WIDTH_SPACE)}, '')"


def truncate_sql(x: str, n: int = 300) -> str:
    return f"CASE WHEN char_length({x}) > {int(n)} THEN concat(substring({x}, 1, {int(n)}), '...') ELSE {x} END"


def first_token_sql(x: str, sep: str = ";") -> str:
    return f"substring_index({x}, {sql_string(sep)}, 1)"


def strip_ws(c: str) -> Column:
    """Remove leading and trailing Unicode white space (``btrim`` over the
    explicit set; ``trim`` would only remove ASCII spaces)."""
    return F.expr(strip_ws_sql(ref(c)))


def clean(c: str) -> Column:
    """Null becomes "", then outer white space is stripped."""
    return F.expr(clean_sql(ref(c)))


def title_case(c: str) -> Column:
    """Upper-case every cased letter that does not follow a cased letter."""
    return F.expr(title_case_sql(ref(c)))


def title_case_if_lower(c: str) -> Column:
    """Title-case a name only when it has a lower-case letter and no
    upper-case letter."""
    return F.expr(title_case_if_lower_sql(ref(c)))


def blank_sentinel(c: str) -> Column:
    """Null and the exact placeholder cells ``nan``, ``0``, ``0.0``, ``None`` and
    ``False`` become ""; matching is whole-cell and case-sensitive."""
    return F.expr(blank_sentinel_sql(ref(c)))


def blank_flag(c: str) -> Column:
    """As blank_sentinel, and also any whole-cell number equal to zero and
    ``false`` in any case; used for scores and modality flags."""
    return F.expr(blank_flag_sql(ref(c)))


def is_set(c: str) -> Column:
    """A flag is set when it is non-empty after stripping outer white space."""
    return F.expr(is_set_sql(ref(c)))


def guard_currency(c: str) -> Column:
    """Insert a zero-width space after every dollar sign."""
    return F.expr(guard_currency_sql(ref(c)))


def strip_zero_width(c: str) -> Column:
    """Remove every zero-width space."""
    return F.expr(strip_zero_width_sql(ref(c)))


def truncate(c: str, n: int = 300) -> Column:
    """Text longer than ``n`` characters becomes its first ``n`` and ``...``."""
    return F.expr(truncate_sql(ref(c), n))


def first_token(c: str, sep: str = ";") -> Column:
    """Text before the first separator, untrimmed; the whole value without one."""
    return F.expr(first_token_sql(ref(c), sep))
