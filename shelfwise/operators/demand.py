"""Demand operators over invoice lines: daily sales, trailing sales rates
and the latest invoice date per product and branch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import K, exact_sum
from shelfwise.rules import SALES_WINDOWS


def daily_sales(invoices: DataFrame) -> DataFrame:
    """Net invoiced quantity per key and invoice date; returns included."""
    return invoices.groupBy(*K, "invoice_date").agg(exact_sum("quantity_invoiced").alias("quantity"))


def window_rate(quantity: str, as_of: dt.date, days: int):
    """Average daily quantity dated ``as_of - days`` to ``as_of - 1``.

    The window's exact sum is converted to double and divided once by the
    window length, so days without sales count as zero and returns that
    cancel sales give exactly zero.
    """
    start, end = F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1)
    in_window = F.col("invoice_date").between(start, end)
    total = F.sum(F.when(in_window, F.col(quantity)))
    return (F.coalesce(total.cast("double"), F.lit(0.0)) / F.lit(float(days))).alias(f"avg_day_{days}")


def sales_velocity(
    sales: DataFrame,
    as_of: dt.date,
    windows: tuple[int, ...] = SALES_WINDOWS,
    quantity: str = "quantity_invoiced",
) -> DataFrame:
    """Average daily net sales per key over each trailing window ending the
    day before ``as_of``.

    ``sales`` may be raw invoice lines or the output of ``daily_sales``
    (pass ``quantity="quantity"``).  Every key of the input gets a row,
    whatever its dates; all windows come out of one aggregation.
    """
    return sales.groupBy(*K).agg(*[window_rate(quantity, as_of, n) for n in windows])


def last_invoice_date(invoices: DataFrame) -> DataFrame:
    """Latest invoice date per key, future dates and returns included."""
    return invoices.groupBy(*K).agg(F.max("invoice_date").alias("last_so_date"))


def invoice_summary(
    invoices: DataFrame, as_of: dt.date, windows: tuple[int, ...] = SALES_WINDOWS
) -> DataFrame:
    """Sales rates and the latest invoice date of every key, in one pass.

    Invoices are by far the largest source.  The report needs three things
    from them, all grouped by the same key: the key itself, the trailing
    rates and the last invoice date.  Computing them in one aggregation
    scans and shuffles the invoices once instead of three times.
    """
    return invoices.groupBy(*K).agg(
        *[window_rate("quantity_invoiced", as_of, n) for n in windows],
        F.max("invoice_date").alias("last_so_date"),
    )
