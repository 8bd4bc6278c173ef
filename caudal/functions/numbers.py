"""Parsing and formatting of numbers written in Chilean style.

In the quote form a dot always groups thousands and a comma marks decimals, so ``3.600.000``
is three million six hundred thousand and ``0,5`` is one half. ``0.5`` therefore reads as 5.
A comma followed by exactly three final digits (``0,125``) is ambiguous and rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with an optional exponent, after separators are removed.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading and trailing white space, Unicode spaces included.
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_spaces(c: Column) -> Column:
    """Remove white space (Unicode spaces included) from both ends."""
    return F.regexp_replace(c, EDGE_SPACE, "")


def parse_local_number(c: Column) -> Column:
    """Parse local-style number text into ``struct(value double, status string)``.

    status is ``ok``, ``missing`` (null, empty or only spaces) or ``not_numeric``;
    value is null unless the status is ``ok``.
    """
    t = F.trim(c)
    missing = c.isNull() | (strip_spaces(c) == "")
    comma_decimal = t.contains(",") & ~t.rlike(r"[0-9],[0-9]{3}$")
    normalised = F.when(
        comma_decimal, F.translate(F.translate(t, ".", ""), ",", ".")
    ).otherwise(F.translate(t, ". ", ""))
    numeric = normalised.rlike(DECIMAL_PATTERN)
    status = (
        F.when(missing, F.lit("missing"))
        .when(numeric, F.lit("ok"))
        .otherwise(F.lit("not_numeric"))
    )
    value = F.when(~missing & numeric, normalised.try_cast("double"))
    return F.struct(value.alias("value"), status.alias("status"))


def parse_plain_number(c: Column) -> Column:
    """Parse text holding a decimal number with a point as decimal mark; anything else is null."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def format_local(c: Column, digits: int, prefix: str = "") -> Column:
    """Format with ``.`` between thousands and ``,`` before decimals; halves round to even."""
    text = F.translate(F.format_number(c, digits), ",.", ".,")
    if prefix:
        text = F.concat(F.lit(prefix), text)
    return F.when(c.isNotNull(), text)


def truncate_to_int(c: Column) -> Column:
    """Truncate toward zero into an int; values outside the int range give null."""
    return F.when(F.abs(c) < 2147483648.0, c.cast("long").cast("int"))


def clip(x: Column, low: Column, high: Column) -> Column:
    """``x`` brought within ``low`` and ``high``; null stays null. ``low`` wins if the two cross."""
    return F.when(x.isNotNull(), F.greatest(F.least(x, high), low))
