"""Small column helpers.

They keep three conventions in one place: quantities are summed as exact
decimals and only then turned into doubles; a NULL flag is not true; and
orderings spell out where NULLs go, because Spark's defaults differ from
other engines'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report key, in the order every grouping and join uses, so that one
# hash partitioning on it serves all the joins of the assembly.
K = ["product_code", "branch_code"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_double(c: str | Column) -> Column:
    return col(c).cast("double")


def exact_sum(c: str | Column) -> Column:
    """Sum as exact decimals, then convert once to double."""
    return F.sum(col(c)).cast("double")


def stable_sum(c: str | Column, scale: int = 4) -> Column:
    """Sum of a double column that does not depend on row order.

    Floating-point addition is not associative, so a plain sum can change
    in its last bits with partitioning.  Each value is taken as a decimal
    with ``scale`` places (exact for quantities, which carry four) and the
    decimals are summed exactly.
    """
    return F.sum(col(c).cast(f"decimal(38,{scale})")).cast("double")


def is_true(c: str | Column) -> Column:
    """``c IS TRUE``: NULL counts as false."""
    return col(c).eqNullSafe(F.lit(True))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / NULLIF(den, 0)``: NULL when the divisor is zero."""
    return F.try_divide(col(num), col(den))


def midnight(c: str | Column) -> Column:
    """The start of the day of a date or timestamp, as timestamp_ntz."""
    return col(c).cast("date").cast("timestamp_ntz")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(col(end).cast("date"), col(start).cast("date")).cast("int")


def latest_or_missing(ts: str | Column, null_wins: bool) -> Column:
    """Latest value of a group of candidate dates.

    With ``null_wins`` a single NULL candidate makes the result NULL, which
    is what ordering the candidates newest first with NULLs first and keeping
    the top row does.  Otherwise NULLs are skipped.
    """
    c = col(ts)
    if null_wins:
        return F.when(F.count(F.lit(1)) == F.count(c), F.max(c))
    return F.max(c)


def sort_keys(columns: list[str]) -> list[Column]:
    """Ascending order on the given columns, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]
