"""Scalar column expressions used by the cleaning steps.

All of them keep NULL as NULL and never divide by zero (Spark's ANSI mode would
raise), so they can run inside whole-stage code generation on any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c, sentinel=0) -> Column:
    """A sentinel value (a score of 0 means "not done") becomes NULL."""
    return F.nullif(col_(c), F.lit(sentinel))


def flag(test: Column) -> Column:
    """Boolean test as 1/0; NULL stays NULL."""
    return test.cast("int")


def ratio(a, b) -> Column:
    """a / b; a zero or NULL divisor gives NULL."""
    return F.try_divide(col_(a), col_(b))


def reciprocal(c) -> Column:
    """1 / c, turning a time into a speed; 0 and NULL give NULL."""
    return F.try_divide(F.lit(1.0), col_(c))


def cap(c, limit) -> Column:
    """Upper cap that keeps NULL (unlike ``least``, which skips NULL)."""
    c = col_(c)
    return F.when(c > F.lit(limit), F.lit(float(limit))).otherwise(c)


DATE_PATTERNS = {"-": "yyyy-MM-dd", "/": "yyyy/MM/dd"}


def parse_date(c) -> Column:
    """Date written ``yyyy-MM-dd`` or ``yyyy/MM/dd``; anything else is NULL."""
    c = col_(c)
    return F.coalesce(*[F.try_to_date(c, p) for p in DATE_PATTERNS.values()])


def age_at(birth, visit, days_per_year: float = 365.0) -> Column:
    """Age in years as day difference / 365."""
    return F.datediff(parse_date(visit), parse_date(birth)) / F.lit(days_per_year)


def band(c, rules: list[tuple[Column, str]]) -> Column:
    """First matching rule's label, else NULL. ``rules`` are (predicate, label)."""
    expr = None
    for pred, label in rules:
        expr = F.when(pred, F.lit(label)) if expr is None else expr.when(pred, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def row_mean(cols: list) -> Column:
    """Mean of the given columns; any NULL gives NULL."""
    total = col_(cols[0])
    for c in cols[1:]:
        total = total + col_(c)
    return total / F.lit(float(len(cols)))


def number_text(c) -> Column:
    """Text of a number, whole numbers without a decimal point."""
    c = col_(c)
    return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))
