"""Helpers shared by the runnable jobs: the report date and output tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.tables import output_root, write_table


def default_as_of(invoices: DataFrame) -> dt.date:
    """The day after the latest invoice date: the report then describes the
    latest complete day of the invoice feed.  One small aggregate."""
    latest = invoices.agg(F.max("invoice_date")).first()[0]
    if latest is None:
        raise ValueError("cannot derive as_of: the invoice source has no dated rows")
    return latest + dt.timedelta(days=1)


def resolve_as_of(invoices: DataFrame, as_of: dt.date | str | None) -> dt.date:
    if as_of is None:
        return default_as_of(invoices)
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


__all__ = ["default_as_of", "output_root", "resolve_as_of", "write_table"]
