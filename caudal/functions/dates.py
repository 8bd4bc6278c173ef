"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_step(start: Column, k: Column) -> Column:
    """Move ``start`` by ``k`` calendar months keeping its day number.

    A day past the end of the target month overflows into the next month, so stepping
    2026-01-31 gives 2026-01-31, 2026-03-03, 2026-03-31, 2026-05-01. (``add_months``
    alone would clamp to the month end instead.)
    """
    first = F.add_months(F.trunc(start, "MM"), k)
    return F.date_add(first, F.dayofmonth(start) - 1)


def format_dmy(c: Column) -> Column:
    """Day-month-year text such as ``31-01-2026``."""
    return F.date_format(c, "dd-MM-yyyy")
