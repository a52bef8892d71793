"""Analyses over the report rows: slow movers, dead stock, overstock,
stock-out risk, reorder quantities, branch and category summaries, and keys
the report repeats; and stock turn and value.

Those over report rows do not need their numbering, so they start from
``report_rows`` and skip the ordering pass.  Stock turn and value sum
quantities, which report rows repeat for repeated keys, so they start from the
sources, summed by key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import K, calendar_days, safe_ratio, stable_sum
from shelfwise.operators.demand import last_invoice_date
from shelfwise.operators.purchasing import latest_unit_cost
from shelfwise.operators.recency import last_move_issue, last_sale_date
from shelfwise.operators.stock import stock_on_hand_merged
from shelfwise.plans import mart
from shelfwise.plans.common import resolve_as_of
from shelfwise.rules import Rules
from shelfwise.sources.readers import Sources


# Decimal places kept when summing sales rates, which are not whole
# multiples of 1/10000.
RATE_SCALE = 12


def _rows(spark: SparkSession, source_dir: str, as_of) -> tuple[DataFrame, dt.date]:
    src = Sources.read(spark, source_dir)
    day = resolve_as_of(src.invoices, as_of)
    return mart.report_rows(src, day, Rules()), day


def slow_movers_of(rows: DataFrame) -> DataFrame:
    """Rows holding physical stock that sold nothing, net, in the rate window."""
    return rows.where((F.col("physical_stock_quantity") > 0) & (F.col("sale_condition") == "no sales")).select(
        "branch_code", "product_code", "product_name", "product_category", "physical_stock_quantity",
        "average_sale_60day_quantity", "last_sale_order_date",
    )


def dead_stock_of(rows: DataFrame, as_of: dt.date, days: int = 180) -> DataFrame:
    """Rows holding physical stock with no sale in the last ``days`` days, or ever."""
    cutoff = F.date_sub(F.lit(as_of), days).cast("timestamp_ntz")
    last = F.col("last_sale_order_date")
    return rows.where((F.col("physical_stock_quantity") > 0) & (last.isNull() | (last < cutoff))).select(
        "branch_code", "product_code", "physical_stock_quantity", "last_sale_order_date",
        calendar_days(last, F.lit(as_of)).alias("days_since_last_sale"),
    )


def overstock_of(rows: DataFrame, max_days: float = 180) -> DataFrame:
    """Rows whose physical stock lasts more than ``max_days`` at the 60-day rate."""
    doi = F.col("day_of_inventory")
    return rows.where(doi.isNotNull() & (doi > F.lit(float(max_days)))).select(
        "branch_code", "product_code", "physical_stock_quantity", "average_sale_60day_quantity", "day_of_inventory",
        (F.col("physical_stock_quantity") - F.lit(float(max_days)) * F.col("average_sale_60day_quantity")).alias(
            "excess_quantity"
        ),
    )


def stockout_risk_of(rows: DataFrame, horizon_days: float = 14) -> DataFrame:
    """Rows whose sellable, in-transit and on-order stock lasts less than
    ``horizon_days`` at the 30-day rate."""
    rate = F.col("average_sale_30day_quantity")
    supply = F.col("sale_stock_quantity") + F.col("in_transit_quantity") + F.col("purhase_order_quantity")
    out = rows.where(rate > 0).select(
        "branch_code", "product_code", supply.alias("supply"), "average_sale_30day_quantity",
        safe_ratio(supply, rate).alias("cover_days"),
    )
    return out.where(F.col("cover_days") < F.lit(float(horizon_days)))


def reorder_quantity_of(rows: DataFrame, target_days: float = 30) -> DataFrame:
    """Quantity to order so stock on hand, in transit and on order covers
    ``target_days`` at the 60-day rate; never negative, not rounded."""
    rate = F.col("average_sale_60day_quantity")
    need = (
        F.lit(float(target_days)) * rate
        - F.col("sale_stock_quantity")
        - F.col("in_transit_quantity")
        - F.col("purhase_order_quantity")
    )
    return rows.where(rate > 0).select(
        "branch_code", "product_code", "average_sale_60day_quantity",
        F.greatest(F.lit(0.0), need).alias("suggested_quantity"),
    )


def branch_stock_summary_of(rows: DataFrame) -> DataFrame:
    """Per branch totals of the report."""
    return rows.groupBy("branch_code").agg(
        F.count(F.lit(1)).alias("report_rows"),
        stable_sum("physical_stock_quantity").alias("physical"),
        stable_sum("sale_stock_quantity").alias("sellable"),
        stable_sum("staging_quantity").alias("staging"),
        stable_sum("in_transit_quantity").alias("in_transit"),
        stable_sum("purhase_order_quantity").alias("on_order"),
        F.count(F.when(F.col("sale_condition") == "no sales", 1)).alias("no_sales_rows"),
    )


def category_stock_summary_of(rows: DataFrame) -> DataFrame:
    """Stock and 60-day rate by category and sub-category, with category
    subtotals and a grand total, in one rollup."""
    rolled = rows.rollup("product_category", "product_sub_category").agg(
        F.count(F.lit(1)).alias("report_rows"),
        stable_sum("physical_stock_quantity").alias("physical"),
        stable_sum("average_sale_60day_quantity", RATE_SCALE).alias("rate_60"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "sub_category").when(F.col("_gid") == 1, "category").otherwise("all")
    return rolled.select(
        level.alias("level"), "product_category", "product_sub_category", "report_rows", "physical", "rate_60"
    )


def duplicate_report_keys_of(rows: DataFrame) -> DataFrame:
    """Keys occurring in more than one report row."""
    return (
        rows.groupBy("product_code", "branch_code")
        .agg(F.count(F.lit(1)).alias("report_rows"))
        .where(F.col("report_rows") > 1)
    )


def product_categories(product_master: DataFrame) -> DataFrame:
    """One category per product code, the first by name where the master
    repeats a code; products without a category are left out."""
    categories = product_master.groupBy(F.col("default_code").alias("product_code"))
    return categories.agg(F.min("product_category").alias("product_category")).where("product_category IS NOT NULL")


def inventory_turnover_of(
    stock_snapshots: DataFrame,
    invoices: DataFrame,
    categories: DataFrame,
    as_of: dt.date,
    days: int = 90,
    prefix: str = Rules().prefix,
) -> DataFrame:
    """Stock turn per branch and category at the current stock.

    ``products`` counts those with a stock row or an invoice line in the
    ``days`` days before ``as_of``; ``sales_90`` is the net quantity sold in
    those days; ``turnover_90`` is ``sales_90`` over physical stock, NULL
    without positive stock; ``days_of_stock`` is the physical stock over the
    daily rate, NULL without positive sales.  Stock and sales are stacked and
    summed by key, so repeated keys are counted once.
    """
    none = F.lit(0).cast("decimal(18,4)")
    window = F.col("invoice_date").between(F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1))
    stocked = stock_snapshots.select(
        F.col("product").alias("product_code"), F.col("branch").alias("branch_code"), "physical", none.alias("sold")
    )
    sold = invoices.where(window).select(*K, none.alias("physical"), F.col("quantity_invoiced").alias("sold"))
    by_key = (
        stocked.union(sold)
        .where(F.col("product_code").startswith(prefix))
        .groupBy(*K)
        .agg(F.sum("physical").alias("physical"), F.sum("sold").alias("sold"))
    )
    total = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0))
    agg = by_key.join(categories, "product_code").groupBy("branch_code", "product_category").agg(
        F.count(F.lit(1)).alias("products"), total("physical").alias("physical"), total("sold").alias("sales_90")
    )
    return agg.select(
        "*",
        F.when(F.col("physical") > 0, F.col("sales_90") / F.col("physical")).alias("turnover_90"),
        F.when(F.col("sales_90") > 0, F.col("physical") / (F.col("sales_90") / F.lit(float(days)))).alias("days_of_stock"),
    )


def stock_valuation_of(rows: DataFrame, unit_costs: DataFrame, as_of: dt.date, dead_days: int = 180) -> DataFrame:
    """Value of physical stock per branch and category at the latest
    purchase price of each product.

    ``rows`` holds one row per product and branch.  Those with positive
    physical stock are valued at their product's ``unit_cost``; those without
    a known cost are counted in ``unvalued_products`` instead.
    ``dead_stock_value`` is the part held by products with no sale at the
    branch in the last ``dead_days`` days, or ever (as in
    ``dead_stock``).  Values are summed as exact decimals and kept to four
    places.
    """
    stocked = F.col("physical_stock_quantity") > 0
    value = F.col("physical_stock_quantity").cast("decimal(18,4)") * F.col("unit_cost")
    last = F.col("last_sale_order_date")
    dead = last.isNull() | (last < F.date_sub(F.lit(as_of), dead_days).cast("timestamp_ntz"))

    def money(c):
        return F.coalesce(F.round(F.sum(c), 4).cast("double"), F.lit(0.0))

    agg = rows.join(unit_costs, "product_code", "left").groupBy("branch_code", "product_category").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(stocked, 1)).alias("stocked_products"),
        F.count(F.when(stocked & F.col("unit_cost").isNull(), 1)).alias("unvalued_products"),
        money(F.when(stocked, value)).alias("stock_value"),
        money(F.when(stocked & dead, value)).alias("dead_stock_value"),
    )
    return agg.withColumn(
        "dead_stock_share",
        F.when(F.col("stock_value") != 0, F.col("dead_stock_value") / F.col("stock_value")),
    )


# Jobs ----------------------------------------------------------------------


def slow_movers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Report rows with physical stock and no net sales in 60 days."""
    return slow_movers_of(_rows(spark, source_dir, as_of)[0])


def dead_stock(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Report rows with physical stock and no sale in 180 days or ever."""
    rows, day = _rows(spark, source_dir, as_of)
    return dead_stock_of(rows, day)


def overstock(spark: SparkSession, source_dir: str, as_of: dt.date | None = None, max_days: float = 180) -> DataFrame:
    """Report rows covering more than ``max_days`` days, with the excess."""
    return overstock_of(_rows(spark, source_dir, as_of)[0], max_days)


def stockout_risk(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, horizon_days: float = 14
) -> DataFrame:
    """Report rows that will not last ``horizon_days`` at the 30-day rate."""
    return stockout_risk_of(_rows(spark, source_dir, as_of)[0], horizon_days)


def reorder_quantity(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, target_days: float = 30
) -> DataFrame:
    """Suggested order quantity per report row."""
    return reorder_quantity_of(_rows(spark, source_dir, as_of)[0], target_days)


def branch_stock_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Per branch totals of the report."""
    return branch_stock_summary_of(_rows(spark, source_dir, as_of)[0])


def category_stock_summary(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Category and sub-category totals with subtotals and a grand total."""
    return category_stock_summary_of(_rows(spark, source_dir, as_of)[0])


def duplicate_report_keys(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Keys that occur in more than one report row."""
    return duplicate_report_keys_of(_rows(spark, source_dir, as_of)[0])


def inventory_turnover(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stock turn and days of stock per branch and category."""
    src = Sources.read(spark, source_dir)
    day = resolve_as_of(src.invoices, as_of)
    return inventory_turnover_of(src.stock_snapshots, src.invoices, product_categories(src.product_master), day)


def stock_valuation(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stock and dead stock value per branch and category."""
    src = Sources.read(spark, source_dir)
    day = resolve_as_of(src.invoices, as_of)
    costs = latest_unit_cost(src.purchase_lines, src.erp_products)
    rules = Rules()
    stock = stock_on_hand_merged(src.stock_snapshots).where(F.col("product_code").startswith(rules.prefix))
    issues = last_move_issue(src.stock_moves, src.erp_products, src.erp_locations, src.erp_branches)
    rows = (
        stock.join(last_sale_date(last_invoice_date(src.invoices), issues, rules.null_date_wins), K, "left")
        .join(product_categories(src.product_master), "product_code")
        .withColumnsRenamed({"physical_stock": "physical_stock_quantity", "last_so_date": "last_sale_order_date"})
    )
    return stock_valuation_of(rows, costs, day)
