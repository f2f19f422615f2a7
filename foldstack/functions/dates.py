"""Loose date text -> normal text and real dates.

Dates arrive written year, month, day in that order with any padding and any
separator (``2021-3-7``, ``2021/03/07``, ``2021.03.7 9:5``).  The digit runs are
read in order; there is no calendar check in the normal text (``2021-02-30``
survives), while :func:`repair_date` moves an impossible day to the month's end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digit_runs(c) -> Column:
    """Array of the digit runs of a text, in order."""
    return F.regexp_extract_all(_col(c), F.lit(r"(\d+)"), 1)


def date_numbers(c) -> tuple[Column, Column, Column, Column]:
    """(n_runs, year, month, day) read from the first three digit runs."""
    runs = digit_runs(c)
    n = F.size(runs)
    y, m, d = (F.try_element_at(runs, F.lit(i)).try_cast("bigint") for i in (1, 2, 3))
    return n, y, m, d


def normalize_date_text(c) -> Column:
    """``YYYY-MM-DD`` with zero padding; null when fewer than three digit runs."""
    n, y, m, d = date_numbers(c)
    ok = (n >= 3) & y.isNotNull() & m.isNotNull() & d.isNotNull()
    return F.when(ok, F.format_string("%04d-%02d-%02d", y, m, d))


def plausible_date(c) -> Column:
    """True when the text has three runs, a month 1-12 and a day 1-31."""
    n, y, m, d = date_numbers(c)
    return F.coalesce(
        (n >= 3) & y.between(1, 9999) & m.between(1, 12) & d.between(1, 31), F.lit(False))


def repair_date(c) -> Column:
    """A real date: a day past the month's end becomes its last day.

    A month outside 1-12, day 0, or fewer than three runs give null.
    """
    n, y, m, d = date_numbers(c)
    ok = (n >= 3) & y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    first = F.make_date(y.cast("int"), m.cast("int"), F.lit(1))
    last_day = F.dayofmonth(F.last_day(first))
    day = F.least(d, last_day.cast("bigint")).cast("int")
    return F.when(ok, F.make_date(y.cast("int"), m.cast("int"), day))
