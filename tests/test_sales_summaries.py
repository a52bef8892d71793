"""Daily sales and last sale dates on hand-made rows."""

from __future__ import annotations

import pytest

from shelfwise.operators import demand, recency
from tests.conftest import rows_of_spark
from tests.sources_builder import day, frame, ts
from tests.test_planning import sale


@pytest.fixture
def invoices(spark):
    rows = [
        sale("P1", day("2025-05-01"), 3), sale("P1", day("2025-05-01"), -1.5), sale("P1", day("2025-05-09"), 0.0001),
        sale("P1", None, 4), sale("p1", day("2025-05-01"), 7), sale("P2", None, 1), sale(None, day("2025-05-02"), 2, None),
    ]
    return frame(spark, "invoices", rows)


def test_daily_sales_net_returns_and_keep_unknown_days_and_codes(invoices):
    assert sorted(rows_of_spark(demand.daily_sales(invoices)), key=str) == sorted([
        ("P1", "B1", "2025-05-01 00:00:00", 1.5), ("P1", "B1", "2025-05-09 00:00:00", 0.0001), ("P1", "B1", None, 4.0),
        ("p1", "B1", "2025-05-01 00:00:00", 7.0), ("P2", "B1", None, 1.0), (None, None, "2025-05-02 00:00:00", 2.0),
    ], key=str)


def test_last_sale_dates(spark, invoices):
    """A key without a dated invoice has no known invoice date; against a later
    delivery, that missing date wins only by the standard rule."""
    invoiced = demand.last_invoice_date(invoices)
    dates = {tuple(r[:2]): r[2] for r in invoiced.collect()}
    assert dates == {
        ("P1", "B1"): day("2025-05-09"), ("p1", "B1"): day("2025-05-01"), ("P2", "B1"): None, (None, None): day("2025-05-02"),
    }
    issued = [("P1", "B1", ts("2025-05-09T08:30")), ("P2", "B1", ts("2025-04-01T10:00")), ("P3", "B2", ts("2025-01-01"))]
    moves = spark.createDataFrame(issued, "product_code string, branch_code string, last_so_date timestamp_ntz")
    last = lambda null_wins: {r.product_code: r.last_so_date for r in recency.last_sale_date(invoiced, moves, null_wins).collect()}
    assert last(True)["P2"] is None and last(False)["P2"] == ts("2025-04-01T10:00")
    assert last(True)["P1"] == last(False)["P1"] == ts("2025-05-09T08:30")
    assert last(True)["p1"] == ts("2025-05-01") and last(True)["P3"] == ts("2025-01-01")
