"""Column expressions that read the text dates, months and amounts of the raw exports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  By default unreadable text becomes null (``try_cast`` /
``try_to_date``) instead of failing the whole job, and the quarantine job
lists it; ``on_error="raise"`` uses the strict ANSI casts instead, so a bad
export stops the job with the offending value in the error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is written with a comma as decimal mark and any label or grouping
# characters around it, e.g. "US$ 55 779,40".
MONEY_TYPE = "decimal(18,2)"
# Month labels of the finance sheet, e.g. "Jan-24" (parsed without regard to case).
MONTH_LABEL_PATTERN = "MMM-yy"
DATE_PATTERN = "^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repaired_date_text(c: str | Column) -> Column:
    """Text date whose four-digit year starts with ``00`` gets ``20`` instead.

    ``0024-01-22`` becomes ``2024-01-22``, outer spaces aside; other text is unchanged.
    """
    return F.regexp_replace(_col(c), "^(?<spaces> *)00(?=[0-9]{2})", "${spaces}20")


def _read_as(value: Column, type_name: str, on_error: str) -> Column:
    if on_error == "raise":
        return value.cast(type_name)
    if on_error == "null":
        return value.try_cast(type_name)
    raise ValueError(f"on_error must be 'null' or 'raise', not {on_error!r}")


def repaired_date(c: str | Column, on_error: str = "null") -> Column:
    """Repair the century, then read the text as a ``yyyy-mm-dd`` date; null if unreadable.

    Only a full date with outer spaces at most is one: ``2024-03`` or a date
    followed by words is unreadable.
    """
    text = repaired_date_text(c)
    other = F.raise_error(F.concat(F.lit("no yyyy-mm-dd date: "), text)).cast("date") if on_error == "raise" else F.lit(None)
    return F.when(text.isNull() | text.rlike(DATE_PATTERN), _read_as(text, "date", on_error)).otherwise(other)


def money_digits(c: str | Column) -> Column:
    """Keep only digits and commas, then make the comma the decimal point."""
    return F.replace(F.regexp_replace(_col(c), "[^0-9,]", ""), F.lit(","), F.lit("."))


def money_amount(c: str | Column, on_error: str = "null") -> Column:
    """Comma-decimal money text as ``decimal(18,2)``, rounded half up; null if unreadable.

    ``US$ 55 779,40`` gives 55779.40, ``1.234,56`` gives 1234.56 and the
    point-decimal ``1234.56`` gives 123456.00 (points are grouping marks).
    """
    return _read_as(money_digits(c), MONEY_TYPE, on_error)


def currency_label(c: str | Column) -> Column:
    """What is left of a money text without digits and commas, outer spaces trimmed."""
    return F.trim(F.regexp_replace(_col(c), "[0-9,]", ""))


def month_start(c: str | Column, on_error: str = "null") -> Column:
    """``Mon-yy`` label (any case) as the first day of that month, years 2000-2099; else null."""
    if on_error == "raise":
        return F.to_date(_col(c), MONTH_LABEL_PATTERN)
    return F.try_to_date(_col(c), MONTH_LABEL_PATTERN)
