"""Text expressions for extracted report pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense, plus the ASCII separators that Python also treats as space.
_WS = r"[\s\x{1c}-\x{1f}]"


def clean_text(c: Column) -> Column:
    """Rejoin hyphenated line breaks, flatten lines, squeeze white space and trim.

    The hyphen + line break is removed first; otherwise split words would stay split.
    Null counts as empty text.
    """
    t = F.coalesce(c, F.lit(""))
    t = F.regexp_replace(t, r"-(\r\n|\n|\r)", "")
    t = F.regexp_replace(t, r"\r\n|\n|\r", " ")
    t = F.regexp_replace(t, r"(?U)" + _WS + "+", " ")
    return F.regexp_replace(t, r"(?U)^" + _WS + "+|" + _WS + "+$", "")


def word_tokens(c: Column) -> Column:
    """Lower-cased words: split on anything that is not a letter or digit, empties dropped."""
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), r"(?U)[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != "")
