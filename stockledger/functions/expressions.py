"""Built-in column expressions for the ledger rules.

All of these stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pack date is a four-digit year, then a month and a day of one or two
# digits, with the same separator ('/' or '-') twice.
PACK_DATE_PATTERN = r"^[0-9]{4}([/-])[0-9]{1,2}\1[0-9]{1,2}$"
# A ship date is exactly yyyy-mm-dd.
SHIP_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

TIERS = ("labelled", "packaged", "bulk")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_equals(c: str | Column, value: str) -> Column:
    """Case-insensitive equality where white space counts; NULL stays NULL."""
    return F.lower(col(c)) == F.lit(value.lower())


def is_open_status(status: str | Column) -> Column:
    """True unless the status reads 'closed' in any case; a NULL status is open."""
    return ~F.coalesce(ci_equals(status, "closed"), F.lit(False))


def pack_date(c: str | Column) -> Column:
    """The date a pack_on_date text names, or NULL when it names none.

    Only the whole text counts: a leading space, a two-digit year, day-first
    order or an impossible day such as 2024-02-30 give NULL.
    """
    text = col(c)
    return F.when(
        text.rlike(PACK_DATE_PATTERN),
        F.try_to_date(F.regexp_replace(text, "/", "-"), "yyyy-M-d"),
    )


def ship_date(c: str | Column) -> Column:
    """The ship date of a po_shipdate text shaped yyyy-mm-dd that is a real date."""
    text = col(c)
    return F.when(text.rlike(SHIP_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def later_of(a: str | Column, b: str | Column) -> Column:
    """The later of two values, NULL if either is NULL."""
    a, b = col(a), col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def as_date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def tier_sku_column(tier: str) -> str:
    if tier not in TIERS:
        raise ValueError(f"unknown tier {tier!r}; expected one of {TIERS}")
    return f"sku_{tier}"


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def week_start(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", col(c)).cast("date")


def exact_sum(c: str | Column, scale: int) -> Column:
    """Exact sum of a decimal column with ``scale`` fractional digits.

    The values are accumulated as whole units of 10^-scale in a 64-bit
    integer rather than as wide decimals, so the aggregation buffer stays
    fixed-width and the arithmetic stays primitive; an overflow raises under
    ANSI mode. NULLs are skipped and an all-NULL group gives NULL. The result
    is a decimal(38, scale), to be cast to the reported type.
    """
    units = (col(c) * F.lit(10**scale)).cast("long")
    return F.sum(units).cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))


def normalized_name(c: str | Column) -> Column:
    """Lower-cased name with outer white space removed and inner runs made one space."""
    trimmed = F.regexp_replace(F.lower(col(c)), r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def exact_mean(c: str | Column, scale: int) -> Column:
    """Mean of the non-NULL values of a decimal column, rounded once, half away from zero, to ``scale`` digits."""
    total, n = F.sum((col(c) * F.lit(10**scale)).cast("long")), F.count(c)
    # Whole-number division of (2|total| + n) by 2n rounds the quotient half up.
    size = F.call_function("div", F.abs(total) * 2 + n, F.nullif(n * 2, F.lit(0)))
    return (F.signum(total).cast("long") * size).cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))


def exact_window_sum(c: str | Column, scale: int, window) -> Column:
    """``exact_sum`` over a window frame."""
    units = (col(c) * F.lit(10**scale)).cast("long")
    return F.sum(units).over(window).cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
