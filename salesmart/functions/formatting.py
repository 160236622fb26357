"""Display formatting of report numbers and exact half-away-from-zero rounding.

Reports show counts as grouped whole numbers (``1,234,567``), money as a
dollar amount with a leading minus sign (``-$1,235``) and rates as whole
percents (``67%``).  Numbers are rounded half away from zero first, because
``format_number`` alone rounds half to even; nothing is padded and null stays
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_count(c: str | Column) -> Column:
    """Whole number with ``,`` between thousands: ``0``, ``1,234,567``."""
    return F.format_number(F.round(_col(c), 0), 0)


def format_money(c: str | Column) -> Column:
    """``$`` and the grouped whole amount, minus sign first: ``$2,500``, ``-$1,235``."""
    rounded = F.round(_col(c), 0)
    sign = F.when(rounded < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("$"), F.format_number(F.abs(rounded), 0))


def format_percent_value(whole_percent: str | Column) -> Column:
    """A whole-number percent followed by ``%``: ``3%``, ``188%``."""
    return F.concat(_col(whole_percent).cast("string"), F.lit("%"))


def count_percent(num: str, den: str) -> Column:
    """100 x num / den of two non-negative counts, rounded half up to a whole number, exactly.

    Integer arithmetic only: ``(200 num + den) div (2 den)``.  Null when ``den``
    is 0 or null.
    """
    return F.expr(f"CASE WHEN `{den}` != 0 THEN (200 * `{num}` + `{den}`) div (2 * `{den}`) END")


def money_percent(num: str | Column, den: str | Column) -> Column:
    """100 x num / den of two decimals, rounded half away from zero to a whole number.

    Rounded once, from the exact quotient: ``(200 |num| + |den|) div (2 |den|)``
    with its sign.  Null when ``den`` is 0 or null.
    """
    n, d = (_col(x).cast("decimal(32,6)") for x in (num, den))
    whole = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, F.when((n < 0) != (d < 0), -whole).otherwise(whole))


def ratio_percent(num: str | Column, den: str | Column) -> Column:
    """Unformatted rate 100 x num / den as a double, null on a zero or null denominator."""
    d = _col(den).cast("double")
    return F.when(d != 0, F.lit(100.0) * _col(num).cast("double") / d)
