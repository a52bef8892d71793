"""Hand-computed cases of the weekday sales profile, the category sales mix
and sales restatement."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators.sales_analysis import category_sales_mix, sales_restatement, weekday_sales_profile
from tests.sources_builder import day, frame, qty, ts

AS_OF = dt.date(2024, 3, 10)  # a Sunday; one week back is 2024-03-03 (Sunday) .. 2024-03-09 (Saturday)


def sale(branch, on, quantity, product="P1"):
    return {"product_code": product, "branch_code": branch, "invoice_date": day(on) if on else None,
            "quantity_invoiced": qty(quantity)}


def test_weekday_profile_over_whole_weeks(spark):
    invoices = frame(spark, "invoices", [
        sale("B1", "2024-03-04", 10), sale("B1", "2024-03-04", -4),   # Monday, with a return
        sale("B1", "2024-03-06", 6),                                  # Wednesday
        sale("B1", "2024-03-03", 8),                                  # Sunday, first day of the week
        sale("B1", "2024-03-10", 100),                                # the report date: outside
        sale("B1", "2024-03-02", 50),                                 # before the week: outside
        sale("B1", None, 70),                                         # no date: outside
        sale("B2", "2024-03-05", 5), sale("B2", "2024-03-05", -5),    # nets to zero: no share
        sale(None, "2024-03-08", 2),                                  # unknown branch is its own group
    ])
    got = sorted(
        (tuple(r) for r in weekday_sales_profile(invoices, AS_OF, weeks=1).collect()),
        key=lambda t: (t[0] is None, t[0] or "", t[1]),
    )
    assert got == [
        ("B1", 1, 6.0, 2, 6.0, 0.3),
        ("B1", 3, 6.0, 1, 6.0, 0.3),
        ("B1", 7, 8.0, 1, 8.0, 0.4),
        ("B2", 2, 0.0, 2, 0.0, None),
        (None, 5, 2.0, 1, 2.0, 1.0),
    ]


def test_weekday_profile_averages_per_week(spark):
    invoices = frame(spark, "invoices", [sale("B1", "2024-03-04", 10), sale("B1", "2024-02-26", 4)])
    (row,) = weekday_sales_profile(invoices, AS_OF, weeks=2).collect()
    assert (row.iso_weekday, row.quantity, row.average_quantity, row.share) == (1, 14.0, 7.0, 1.0)


def test_weekday_profile_needs_whole_weeks(spark):
    with pytest.raises(ValueError):
        weekday_sales_profile(frame(spark, "invoices", []), AS_OF, weeks=0)


def test_category_mix_against_the_chain(spark):
    master = frame(spark, "product_master", [
        {"default_code": "P1", "product_category": "A"},
        {"default_code": "P1", "product_category": "B"},   # repeated code: the smaller category counts
        {"default_code": "P2", "product_category": "B"},
        {"default_code": "P3", "product_category": None},
    ])
    invoices = frame(spark, "invoices", [
        sale("B1", "2024-02-01", 6, "P1"), sale("B1", "2024-02-01", 2, "P2"),
        sale("B1", "2024-02-01", 1, "P3"), sale("B1", "2024-02-01", 1, "P4"),   # no category, no master row
        sale("B2", "2024-02-01", -3, "P1"), sale("B2", "2024-02-01", 3, "P2"),  # nets to zero
        sale("B3", "2024-03-10", 10, "P2"), sale("B3", "2023-12-10", 5, "P2"),  # just after and before 90 days
        sale(None, "2024-02-01", 100, "P1"), sale("B1", "2024-02-01", 100, None),
    ])
    got = sorted(
        (tuple(round(v, 9) if isinstance(v, float) else v for v in r)
         for r in category_sales_mix(invoices, master, AS_OF).collect()),
        key=lambda t: (t[0], t[1] is None, t[1] or ""),
    )
    # chain: A 6 - 3 = 3, B 2 + 3 = 5, no category 2; total 10
    assert got == [
        ("B1", "A", 6.0, 0.6, 0.3, 2.0),
        ("B1", "B", 2.0, 0.2, 0.5, 0.4),
        ("B1", None, 2.0, 0.2, 0.2, 1.0),
        ("B2", "A", -3.0, None, 0.3, None),
        ("B2", "B", 3.0, None, 0.5, None),
    ]


def arrived(feed, on, quantity, loaded):
    return {"source_system": feed, "product_code": "P1", "branch_code": "B1", "invoice_date": day(on),
            "quantity_invoiced": qty(quantity), "loaded_at": ts(loaded) if loaded else None}


def test_restatement_counts_what_had_arrived(spark):
    invoices = frame(spark, "invoices", [
        arrived("A", "2024-03-05", 10, "2024-03-05 12:00"),
        arrived("A", "2024-03-06", 4, "2024-03-08 09:00"),    # two days late
        arrived("A", "2024-03-07", 6, "2024-03-07 23:00"),
        arrived("A", "2024-03-08", -2, None),                 # no load time: never known at a report
        arrived("A", "2024-03-04", 100, "2024-03-04 08:00"),  # only in windows before the lookback
        arrived("A", "2024-03-09", 50, "2024-03-09 08:00"),   # only in windows after it
        arrived("B", "2024-03-06", 3, "2024-03-06 08:00"),
        arrived("B", "2024-03-08", 0, "2024-03-08 08:00"),
    ])
    got = {(r.source_system, r.report_date): tuple(r)[2:] for r in
           sales_restatement(invoices, AS_OF, lookback_days=3, window_days=2).collect()}
    assert got == {
        ("A", day("2024-03-07")): (10.0, 14.0, 10.0 / 14.0),
        ("A", day("2024-03-08")): (6.0, 10.0, 0.6),
        ("A", day("2024-03-09")): (6.0, 4.0, 1.5),
        ("B", day("2024-03-07")): (3.0, 3.0, 1.0),
        ("B", day("2024-03-08")): (3.0, 3.0, 1.0),
        ("B", day("2024-03-09")): (0.0, 0.0, None),
    }


def test_restatement_replaces_a_line_that_is_sent_again(spark):
    first = arrived("A", "2024-03-06", 10, "2024-03-06 12:00") | {"line_id": 1}
    again = arrived("A", "2024-03-06", 7, "2024-03-08 09:00") | {"line_id": 1}
    invoices = frame(spark, "invoices", [first, first, again])
    got = {r.report_date: tuple(r)[2:] for r in sales_restatement(invoices, AS_OF, lookback_days=3, window_days=2).collect()}
    assert got == {day("2024-03-07"): (10.0, 7.0, 10.0 / 7.0), day("2024-03-08"): (10.0, 7.0, 10.0 / 7.0)}


def test_restatement_needs_positive_windows(spark):
    with pytest.raises(ValueError):
        sales_restatement(frame(spark, "invoices", []), AS_OF, window_days=0)
