"""Calendar-month arithmetic on ``yyyymm`` integers.

A month index ``year * 12 + (month - 1)`` makes "i months earlier" a plain
subtraction that crosses year ends correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(ts: Column) -> Column:
    """``year * 100 + month`` of a date or timestamp, as an int."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def month_index(ym: Column) -> Column:
    return (F.floor(ym / 100) * 12 + (ym % 100) - 1).cast("int")


def index_to_year_month(idx: Column) -> Column:
    return (F.floor(idx / 12) * 100 + (idx % 12) + 1).cast("int")


def add_months_ym(ym: Column, n) -> Column:
    """The ``yyyymm`` of the month ``n`` months after ``ym`` (negative goes back)."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return index_to_year_month(month_index(ym) + n_col)


def first_day(ym: Column) -> Column:
    return F.make_date((ym / 100).cast("int"), (ym % 100).cast("int"), F.lit(1))


def last_day(ym: Column) -> Column:
    return F.last_day(first_day(ym))


# Plain-Python twins for driver-side parameters (a single score month).


def py_month_index(ym: int) -> int:
    return (ym // 100) * 12 + ym % 100 - 1


def py_from_index(idx: int) -> int:
    return (idx // 12) * 100 + idx % 12 + 1


def py_add_months(ym: int, n: int) -> int:
    return py_from_index(py_month_index(ym) + n)


def previous_months(ym: int, n: int) -> list[int]:
    """The ``n`` months before ``ym``, newest first."""
    return [py_add_months(ym, -i) for i in range(1, n + 1)]
