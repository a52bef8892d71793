"""Physical plan checks: the report stays in the JVM, never multiplies
rows by a cartesian product, never funnels report rows through one
partition, and pushes filters and column pruning into the Parquet scans."""

from __future__ import annotations

import inspect

import pytest

from shelfwise.operators import  recency, sales_analysis
from shelfwise.plans import mart
from shelfwise.plans.common import default_as_of
from shelfwise.rules import Rules
from shelfwise.sources.readers import Sources
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def src(spark):
    return Sources.read(spark, data_dir("sf0.01"))


@pytest.mark.parametrize("rules", [Rules(), Rules.corrected()], ids=["default", "corrected"])
def test_report_plan_is_jvm_only_and_distributed(spark, src, rules):
    rows = mart.report_rows(src, default_as_of(src.invoices), rules)
    text = plan_text(rows)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                      "BroadcastNestedLoopJoin", "SinglePartition"):
        assert forbidden not in text, forbidden


def test_numbering_sorts_by_range_not_one_partition(spark, src):
    """The only single-partition exchange carries one count per sort
    partition, never report rows."""
    report = mart.inventory_mart(src, default_as_of(src.invoices))
    lines = plan_text(report).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[_part" in lines[i + 1]
    rows = mart.report_rows(src, default_as_of(src.invoices))
    ordered = rows.orderBy("branch_code", "product_code")
    assert "rangepartitioning" in plan_text(ordered).lower()


def test_invoices_are_scanned_with_pruned_columns(spark, src):
    rows = mart.report_rows(src, default_as_of(src.invoices))
    text = rows._jdf.queryExecution().executedPlan().toString()
    invoice_scans = [line for line in text.splitlines() if "invoices.parquet" in line or "invoices" in line and "ReadSchema" in line]
    assert invoice_scans
    for line in invoice_scans:
        if "ReadSchema" in line:
            assert "loaded_at" not in line and "invoice_number" not in line


def test_filters_reach_the_scan(spark, src):
    moves = recency.last_move_receipt(src.stock_moves, src.erp_products, src.erp_locations, src.erp_branches)
    assert "EqualTo(location_id,8)" in plan_text(moves)
    receipts = recency.last_order_receipt(src.purchase_lines, src.pickings, src.erp_products, src.erp_branches)
    assert "EqualTo(state,done)" in plan_text(receipts)
    assert "StringStartsWith(default_code,P)" in plan_text(receipts)


def test_the_report_scans_each_large_source_once(spark, src):
    """Counted in the final adaptive plan, where reused exchanges scan nothing."""
    position = mart.stock_position(src, default_as_of(src.invoices))
    position.collect()
    final = plan_text(position).split("== Initial Plan ==")[0]
    for source in ("invoices", "stock_moves", "stock_quants", "purchase_lines", "transfer_lines"):
        scans = [line for line in final.splitlines() if "FileScan" in line and f"/{source}.parquet" in line]
        assert len(scans) == 1, (source, len(scans))


def test_top_products_are_cut_to_k_before_the_shuffle(spark, src):
    """Each task sends at most k rows per branch, so a branch with most of
    the catalogue does not gather it in one task."""
    top = sales_analysis.top_products_per_branch(src.invoices, default_as_of(src.invoices))
    lines = plan_text(top).splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(branch_code" in line)
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines[exchange + 1 :])


def test_category_mix_gathers_only_category_totals(spark, src):
    """The chain total is the one single-partition exchange, and it carries
    the per-category aggregate, never invoice lines or branch rows."""
    mix = sales_analysis.category_sales_mix(src.invoices, src.product_master, default_as_of(src.invoices))
    lines = plan_text(mix).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(singles) == 1
    child = lines[singles[0] + 1]
    assert "HashAggregate(keys=[product_category" in child and "sum(_q" in child


def test_restatement_expands_only_daily_totals(spark, src):
    """Invoice lines are summed per feed, invoice day and arrival day before
    any row is copied to the report dates it counts for."""
    restated = sales_analysis.sales_restatement(src.invoices, default_as_of(src.invoices))
    lines = [line.strip() for line in plan_text(restated).splitlines()]
    generate = next(i for i, line in enumerate(lines) if "Generate explode(sequence(" in line)
    below = lines[generate + 1 :]
    assert below[0].startswith("+- HashAggregate(keys=[source_system")
    assert below[1].startswith("+- Exchange hashpartitioning(source_system")
    assert below[2].startswith("+- HashAggregate(keys=[source_system") and "partial_sum" in below[2]
