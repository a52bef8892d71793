"""Per-row metrics of the report: lead times, stock and sale labels, days
of cover, and the report's row numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import calendar_days, safe_ratio
from shelfwise.functions.ordering import number_rows


def lead_times(df: DataFrame, elapsed: bool = False) -> DataFrame:
    """Add ``lead_time_so_po_in_day`` (int) and ``lead_time_po_so_in_day`` (text).

    By default the first is the day of month of the last purchase minus that
    of the last sale, ignoring months and years, and the second is the
    opposite difference as text, or ``'no po'`` when a date is missing.
    With ``elapsed`` the first is the calendar days from sale to purchase.
    """
    po, so = F.col("last_po_date"), F.col("last_so_date")
    if elapsed:
        diff = calendar_days(so, po)
        text = (-diff).cast("string")
    else:
        diff = (F.dayofmonth(po) - F.dayofmonth(so)).cast("int")
        text = (F.dayofmonth(so) - F.dayofmonth(po)).cast("string")
    both = so.isNotNull() & po.isNotNull()
    return df.withColumns(
        {
            "lead_time_so_po_in_day": diff,
            "lead_time_po_so_in_day": F.when(both, text).otherwise(F.lit("no po")),
        }
    )


def stock_condition(df: DataFrame) -> DataFrame:
    """``'new stock'`` when the last sale is strictly before both the last
    purchase and the last transfer; otherwise, NULLs included, ``'old stock'``."""
    so = F.col("last_so_date")
    new = (so < F.col("last_po_date")) & (so < F.col("last_to_date"))
    return df.withColumn("stock_condition", F.when(new, F.lit("new stock")).otherwise(F.lit("old stock")))


def sale_condition(df: DataFrame, window: int = 60) -> DataFrame:
    """``'no sales'`` when the window's rate is zero or negative, else ``'sales'``."""
    rate = F.col(f"avg_day_{window}")
    return df.withColumn("sale_condition", F.when(rate <= 0, F.lit("no sales")).otherwise(F.lit("sales")))


def days_of_cover(df: DataFrame, window: int = 60, overflow: float = 9999999.0) -> DataFrame:
    """Days the physical and the sellable stock last at the window's rate.

    Both are NULL at a zero rate and signed at a negative one.  The third
    column replaces an unknown sellable cover with the ``overflow`` sentinel.
    """
    rate = F.col(f"avg_day_{window}")
    supply = safe_ratio("sales_stock", rate)
    return df.withColumns(
        {
            "day_of_inventory": safe_ratio("physical_stock", rate),
            "day_of_supply": supply,
            "day_of_supply_with_overflow": F.coalesce(supply, F.lit(float(overflow))),
        }
    )


def report_row_number(df: DataFrame, tie_break: list[str] | None = None) -> DataFrame:
    """Number report rows 1..n by branch code, then product code, NULLs last.

    Rows with equal codes are ordered by ``tie_break`` columns (NULLs last),
    so the numbering is repeatable.  The number is alphabetical; it is not a
    slow-mover rank.
    """
    order = ["branch_code", "product_code"] + [c for c in (tie_break or []) if c not in ("branch_code", "product_code")]
    return number_rows(df, order)
