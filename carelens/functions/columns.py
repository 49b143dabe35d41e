"""Reusable column expressions.

Everything here is a composition of ``pyspark.sql.functions`` so it stays
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Presence marks used by the provider presence matrix.
CHECK = "✓"
CROSS = "✗"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Leading and trailing blanks removed."""
    return F.trim(col(c))


def blank_to_null(c) -> Column:
    """Trimmed value, NULL when nothing is left."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def as_code(c) -> Column:
    """Normal form of a type code: trimmed, upper-cased, inner blanks to '_'."""
    return F.regexp_replace(F.upper(F.trim(col(c))), " ", "_")


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(c), "month")


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(col(end), col(start))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero on an exact decimal, returned as double."""
    return F.round(col(c).cast("decimal(38,10)"), places).cast("double")


def pct_half_up(part, whole, places: int = 1) -> Column:
    """100 * part / whole rounded half away from zero, NULL when whole is 0
    or NULL.  Both are whole numbers, and so is the arithmetic: a quotient
    that is rounded before the last step could end on the wrong side."""
    num, den = col(part).cast("long"), col(whole).cast("long")
    size = F.when(den != 0, F.abs(den))
    steps = F.call_function(
        "div", F.abs(num) * (200 * 10 ** places) + size, 2 * size)
    return F.signum(num) * F.signum(den) * steps / 10 ** places


def yes_no(c) -> Column:
    return F.when(col(c), F.lit("Y")).otherwise(F.lit("N"))


def check_mark(c) -> Column:
    return F.when(col(c), F.lit(CHECK)).otherwise(F.lit(CROSS))


def valid_npi(c) -> Column:
    """True when the value is exactly ten digits."""
    return col(c).rlike(r"\A[0-9]{10}\z")
