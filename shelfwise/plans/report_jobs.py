"""Runnable jobs for the stock report and each of its parts.

Every job takes a Spark session and the folder holding the raw sources
(one ``<name>.parquet`` dataset per source), reads only the sources it
needs with their declared schemas, and returns a DataFrame.  Jobs that
depend on the report date take ``as_of``; by default it is the day after
the latest invoice date.  The two report jobs also store their result as a
table and return the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import K, as_double
from shelfwise.operators import attributes, demand, metrics, recency, stock
from shelfwise.plans import mart
from shelfwise.plans.common import output_root, resolve_as_of, write_table
from shelfwise.rules import Rules
from shelfwise.sources.readers import Sources

QUANT_SOURCES = ("stock_quants", "erp_locations", "erp_products", "erp_branches")
REPORT_SOURCES = None  # all twelve


def _read(spark: SparkSession, source_dir: str, names=REPORT_SOURCES) -> Sources:
    return Sources.read(spark, source_dir, names)


def _located(src: Sources) -> DataFrame:
    return stock.located_quants(src.stock_quants, src.erp_locations, src.erp_products, src.erp_branches)


# Stock position ------------------------------------------------------------


def stock_on_hand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centre and branch stock views stacked, one row per snapshot row."""
    return stock.stock_on_hand(_read(spark, source_dir, ("stock_snapshots",)).stock_snapshots)


def stock_on_hand_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock per key with both views summed."""
    return stock.stock_on_hand_merged(_read(spark, source_dir, ("stock_snapshots",)).stock_snapshots)


def located_quants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each system A quant with product code, branch code, usage and flags."""
    located = _located(_read(spark, source_dir, QUANT_SOURCES))
    return located.withColumn("quantity", as_double("quantity"))


def in_transit_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity in transit per key."""
    return stock.in_transit_stock(_located(_read(spark, source_dir, QUANT_SOURCES)))


def staging_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity in staging per key, with the standard precedence of the usage test."""
    return stock.staging_stock(_located(_read(spark, source_dir, QUANT_SOURCES)))


def staging_stock_internal_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity in staging per key, internal locations only."""
    return stock.staging_stock(_located(_read(spark, source_dir, QUANT_SOURCES)), internal_only=True)


def open_purchase_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity still on order, row by row."""
    return stock.open_purchase_quantity(_read(spark, source_dir, ("open_po",)).open_po)


def product_branch_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The keys the report has rows for."""
    src = _read(spark, source_dir, QUANT_SOURCES + ("stock_snapshots", "open_po", "invoices"))
    located = _located(src)
    return stock.product_branch_keys(
        stock.stock_on_hand(src.stock_snapshots),
        stock.in_transit_stock(located),
        src.open_po,
        src.invoices,
        stock.staging_stock(located),
    )


def negative_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys holding negative quants."""
    return stock.negative_stock(_located(_read(spark, source_dir, QUANT_SOURCES)))


def stock_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot physical stock against internal quants per key."""
    src = _read(spark, source_dir, QUANT_SOURCES + ("stock_snapshots",))
    return stock.stock_reconciliation(stock.stock_on_hand_merged(src.stock_snapshots), _located(src))


# Demand --------------------------------------------------------------------


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net invoiced quantity per key and date."""
    return demand.daily_sales(_read(spark, source_dir, ("invoices",)).invoices)


def sales_velocity(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Trailing average daily sales per key."""
    inv = _read(spark, source_dir, ("invoices",)).invoices
    return demand.sales_velocity(inv, resolve_as_of(inv, as_of))


def last_invoice_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest invoice date per key."""
    return demand.last_invoice_date(_read(spark, source_dir, ("invoices",)).invoices)


def product_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned product name, category and sub-category by code."""
    return attributes.product_attributes(_read(spark, source_dir, ("product_master",)).product_master)


# Recency -------------------------------------------------------------------

_A_ORDERS = ("purchase_lines", "pickings", "erp_products", "erp_branches")
_B_MOVES = ("stock_moves", "erp_products", "erp_locations", "erp_branches")


def _order_receipts(src: Sources, rules: Rules = Rules()) -> DataFrame:
    return recency.last_order_receipt(
        src.purchase_lines, src.pickings, src.erp_products, src.erp_branches, rules.receipt_shift_hours, rules.prefix
    )


def _move_receipts(src: Sources, rules: Rules = Rules()) -> DataFrame:
    return recency.last_move_receipt(
        src.stock_moves, src.erp_products, src.erp_locations, src.erp_branches, rules.vendor_location, rules.prefix
    )


def _move_issues(src: Sources, rules: Rules = Rules()) -> DataFrame:
    return recency.last_move_issue(
        src.stock_moves, src.erp_products, src.erp_locations, src.erp_branches, rules.customer_location, rules.prefix
    )


def last_order_receipt(spark: SparkSession, source_dir: str) -> DataFrame:
    """System A: latest done receipt of each key's purchase orders, shifted 7 hours."""
    return _order_receipts(_read(spark, source_dir, _A_ORDERS))


def last_move_receipt(spark: SparkSession, source_dir: str) -> DataFrame:
    """System B: latest move out of the vendor location."""
    return _move_receipts(_read(spark, source_dir, _B_MOVES))


def last_move_issue(spark: SparkSession, source_dir: str) -> DataFrame:
    """System B: latest move into the customer location."""
    return _move_issues(_read(spark, source_dir, _B_MOVES))


def _last_purchase(spark: SparkSession, source_dir: str, null_wins: bool) -> DataFrame:
    src = _read(spark, source_dir, tuple(set(_A_ORDERS + _B_MOVES)))
    return recency.last_purchase_date(_order_receipts(src), _move_receipts(src), null_wins)


def last_purchase_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last purchase receipt across both systems; a missing date wins."""
    return _last_purchase(spark, source_dir, null_wins=True)


def last_purchase_date_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last purchase receipt across both systems; the latest known date wins."""
    return _last_purchase(spark, source_dir, null_wins=False)


def _last_sale(spark: SparkSession, source_dir: str, null_wins: bool) -> DataFrame:
    src = _read(spark, source_dir, _B_MOVES + ("invoices",))
    return recency.last_sale_date(demand.last_invoice_date(src.invoices), _move_issues(src), null_wins)


def last_sale_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last sale across invoices and system B deliveries; a missing date wins."""
    return _last_sale(spark, source_dir, null_wins=True)


def last_sale_date_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last sale across invoices and system B deliveries; the latest known date wins."""
    return _last_sale(spark, source_dir, null_wins=False)


_TRANSFERS = ("transfer_lines", "erp_products", "erp_branches")


def _arrivals(src: Sources) -> DataFrame:
    return recency.transfer_arrivals(src.transfer_lines, src.erp_products, src.erp_branches)


def transfer_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each transfer line with the arrival time the report keeps."""
    return _arrivals(_read(spark, source_dir, _TRANSFERS))


def last_transfer_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last transfer arrival under the standard rules (always NULL)."""
    return recency.last_transfer_date(_arrivals(_read(spark, source_dir, _TRANSFERS)))


def last_transfer_date_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest ETA of received or done transfer lines per key."""
    return recency.last_transfer_date(_arrivals(_read(spark, source_dir, _TRANSFERS)), recency.ARRIVED_STATUSES)


# Assembly and metrics ------------------------------------------------------


def _filled(spark: SparkSession, source_dir: str, as_of, rules: Rules = Rules()) -> DataFrame:
    src = _read(spark, source_dir)
    return mart.stock_position_filled(src, resolve_as_of(src.invoices, as_of), rules)


def stock_position(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Every measure, date and attribute joined to the report keys."""
    src = _read(spark, source_dir)
    return mart.stock_position(src, resolve_as_of(src.invoices, as_of))


def stock_position_filled(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The joined position with missing quantities and rates set to zero."""
    return _filled(spark, source_dir, as_of)


def lead_times(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Lead times from the days of month of the last purchase and sale."""
    df = metrics.lead_times(_filled(spark, source_dir, as_of))
    return df.select(*K, "last_po_date", "last_so_date", "lead_time_so_po_in_day", "lead_time_po_so_in_day")


def lead_times_elapsed(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Lead times as calendar days elapsed between last sale and last purchase."""
    df = metrics.lead_times(_filled(spark, source_dir, as_of), elapsed=True)
    return df.select(*K, "last_po_date", "last_so_date", "lead_time_so_po_in_day", "lead_time_po_so_in_day")


def _stock_condition(filled: DataFrame) -> DataFrame:
    df = metrics.stock_condition(filled)
    return df.select(*K, "last_so_date", "last_po_date", "last_to_date", "stock_condition")


def stock_condition(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """'new stock' or 'old stock' per report row."""
    return _stock_condition(_filled(spark, source_dir, as_of))


def stock_condition_corrected(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stock condition from the corrected dates, over the corrected position."""
    return _stock_condition(_filled(spark, source_dir, as_of, Rules.corrected()))


def sale_condition(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """'sales' or 'no sales' per report row by its 60-day rate."""
    df = metrics.sale_condition(_filled(spark, source_dir, as_of))
    return df.select(*K, "avg_day_60", "sale_condition")


def days_of_cover(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Days of inventory and of supply per report row at the 60-day rate."""
    df = metrics.days_of_cover(_filled(spark, source_dir, as_of))
    return df.select(
        *K, "physical_stock", "sales_stock", "avg_day_60", "day_of_inventory", "day_of_supply",
        "day_of_supply_with_overflow",
    )


def days_of_cover_by_key(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """How long each snapshot row's stock lasts at its key's 60-day rate."""
    src = _read(spark, source_dir, ("stock_snapshots", "invoices"))
    rate = demand.sales_velocity(src.invoices, resolve_as_of(src.invoices, as_of), (60,))
    rows = stock.stock_on_hand(src.stock_snapshots).join(rate, K, "left")
    zero = F.lit(0.0)
    rows = rows.withColumns(
        {
            "physical_stock": F.coalesce("physical_stock", zero),
            "sales_stock": F.coalesce("sales_stock", zero),
            "avg_day_60": F.coalesce("avg_day_60", zero),
        }
    )
    df = metrics.days_of_cover(metrics.sale_condition(rows))
    return df.select(
        *K, "physical_stock", "sales_stock", "avg_day_60", "sale_condition", "day_of_inventory", "day_of_supply",
        "day_of_supply_with_overflow",
    )


def report_row_number(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Row numbers of the categorised report rows, by branch then product."""
    rows = _filled(spark, source_dir, as_of).where(F.col("product_category").isNotNull())
    numbered = metrics.report_row_number(rows.select("branch_code", "product_code"))
    return numbered.select("row_number", "branch_code", "product_code")


def build_inventory_mart(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, rules: Rules = Rules()
) -> DataFrame:
    """The numbered report, not stored."""
    src = _read(spark, source_dir)
    return mart.inventory_mart(src, resolve_as_of(src.invoices, as_of), rules)


def inventory_mart(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, output_dir: str | None = None
) -> DataFrame:
    """The whole report, stored as the ``inventory_mart`` table (replaced on
    each run); returns the stored rows."""
    report = build_inventory_mart(spark, source_dir, as_of)
    return write_table(report, f"{output_root(spark, output_dir, source_dir)}/inventory_mart")


def inventory_mart_corrected(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, output_dir: str | None = None
) -> DataFrame:
    """The report with all five corrections, stored as its own table."""
    report = build_inventory_mart(spark, source_dir, as_of, Rules.corrected())
    return write_table(report, f"{output_root(spark, output_dir, source_dir)}/inventory_mart_corrected")
