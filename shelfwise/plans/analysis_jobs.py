"""Runnable jobs for the demand, purchasing and data quality analyses.

Each takes a Spark session and the folder of raw sources; jobs that need a
report date take ``as_of`` (default: the day after the latest invoice).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (
    allocation,
    approx,
    demand,
    forecast,
    purchasing,
    quality,
    recency,
    sales_analysis,
    stock,
)
from shelfwise.plans.common import output_root, resolve_as_of
from shelfwise.sources.readers import Sources


def _invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources.read(spark, source_dir, ("invoices",)).invoices


def sales_trend(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """7-day against 30-day sales rate per key."""
    inv = _invoices(spark, source_dir)
    return sales_analysis.sales_trend(inv, resolve_as_of(inv, as_of))


def return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned share of invoiced quantity per product."""
    return sales_analysis.return_rate(_invoices(spark, source_dir))


def weekly_sales_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly quantity, lines and distinct products per branch."""
    return sales_analysis.weekly_sales_by_branch(_invoices(spark, source_dir))


def weekday_sales_profile(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of each weekday in a branch's sales over the last 52 weeks."""
    inv = _invoices(spark, source_dir)
    return sales_analysis.weekday_sales_profile(inv, resolve_as_of(inv, as_of))


def category_sales_mix(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Category shares of each branch's 90-day sales against the chain's."""
    src = Sources.read(spark, source_dir, ("invoices", "product_master"))
    return sales_analysis.category_sales_mix(src.invoices, src.product_master, resolve_as_of(src.invoices, as_of))


def sales_restatement(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Share of each past report date's 7-day sales known when it ran."""
    inv = _invoices(spark, source_dir)
    return sales_analysis.sales_restatement(inv, resolve_as_of(inv, as_of))


def monthly_sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly quantity by branch with month and grand totals."""
    return sales_analysis.monthly_sales_rollup(_invoices(spark, source_dir))


def top_products_per_branch(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Ten best-selling products per branch over 90 days."""
    inv = _invoices(spark, source_dir)
    return sales_analysis.top_products_per_branch(inv, resolve_as_of(inv, as_of))


def abc_classification(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """ABC class per product by 90-day net sales."""
    inv = _invoices(spark, source_dir)
    return sales_analysis.abc_classification(inv, resolve_as_of(inv, as_of))


def sales_anomaly_detection(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Days of unusually high net sales per key over 90 days."""
    inv = _invoices(spark, source_dir)
    return sales_analysis.sales_anomaly_detection(inv, resolve_as_of(inv, as_of))


def exponential_smoothing_demand(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, alpha: float = 0.3
) -> DataFrame:
    """Smoothed daily demand level per key as of yesterday."""
    inv = _invoices(spark, source_dir)
    return sales_analysis.exponential_smoothing_demand(inv, resolve_as_of(inv, as_of), alpha)


def purchase_receipt_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order date to first done receipt, per order."""
    src = Sources.read(spark, source_dir, ("purchase_lines", "pickings"))
    return purchasing.purchase_receipt_lead_time(src.purchase_lines, src.pickings)


def unreceived_purchase_orders(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, min_age_days: int = 30
) -> DataFrame:
    """Confirmed orders older than ``min_age_days`` never received."""
    src = Sources.read(spark, source_dir, ("purchase_lines", "pickings", "invoices"))
    day = resolve_as_of(src.invoices, as_of)
    return purchasing.unreceived_purchase_orders(src.purchase_lines, src.pickings, day, min_age_days)


def transfer_in_flight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped, not yet received transfer quantity per key."""
    src = Sources.read(spark, source_dir, ("transfer_lines", "erp_products", "erp_branches"))
    return purchasing.transfer_in_flight(src.transfer_lines, src.erp_products, src.erp_branches)


def purchase_price_change(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Latest purchase price per product against its average over a year."""
    src = Sources.read(spark, source_dir, ("purchase_lines", "erp_products", "invoices"))
    return purchasing.purchase_price_change(src.purchase_lines, src.erp_products, resolve_as_of(src.invoices, as_of))


def late_transfers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Shipped transfers past their ETA per source and destination branch."""
    src = Sources.read(spark, source_dir, ("transfer_lines", "erp_branches", "invoices"))
    return purchasing.late_transfers(src.transfer_lines, src.erp_branches, resolve_as_of(src.invoices, as_of))


def purchase_order_interval(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Ordering cadence per product and branch, and pairs late for an order."""
    src = Sources.read(spark, source_dir, ("purchase_lines", "erp_products", "erp_branches", "invoices"))
    return purchasing.purchase_order_interval(
        src.purchase_lines, src.erp_products, src.erp_branches, resolve_as_of(src.invoices, as_of)
    )


def open_purchase_aging(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Open purchase quantity per ordering branch by order age."""
    src = Sources.read(spark, source_dir, ("purchase_lines", "erp_branches", "invoices"))
    return purchasing.open_purchase_aging(src.purchase_lines, src.erp_branches, resolve_as_of(src.invoices, as_of))


def purchase_fill_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Received against ordered quantity per ordering branch."""
    src = Sources.read(spark, source_dir, ("purchase_lines", "erp_branches"))
    return purchasing.purchase_fill_rate(src.purchase_lines, src.erp_branches)


def source_validation(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rule violation counts of the raw sources.

    The counts are appended to the ``source_validation_log`` table with a
    run id and time, so runs can be compared; the rows of this run are
    returned.
    """
    src = Sources.read(
        spark,
        source_dir,
        ("invoices", "stock_snapshots", "stock_quants", "stock_moves", "open_po", "product_master",
         "erp_products", "erp_locations"),
    )
    run_id = uuid.uuid4().hex
    counts = quality.source_validation(src).select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_at"), "table_name", "rule", "violations"
    )
    path = f"{output_root(spark, output_dir, source_dir)}/source_validation_log"
    counts.write.mode("append").parquet(path)
    stored = spark.read.parquet(path).where(F.col("run_id") == run_id)
    return stored.select("table_name", "rule", "violations")


def duplicate_product_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes held by more than one product id within a system."""
    return quality.duplicate_product_codes(Sources.read(spark, source_dir, ("erp_products",)).erp_products)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """References missing from their system's lookup table."""
    src = Sources.read(
        spark,
        source_dir,
        ("stock_quants", "purchase_lines", "transfer_lines", "stock_moves", "erp_products", "erp_locations",
         "erp_branches"),
    )
    return quality.orphan_references(src)


def code_normalization_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes that differ only by case or surrounding spaces."""
    src = Sources.read(spark, source_dir, ("invoices", "stock_snapshots", "open_po", "product_master"))
    return quality.code_normalization_collisions(src.invoices, src.stock_snapshots, src.open_po, src.product_master)



# Approximate summaries and sampling ------------------------------------------


def approx_distinct_products_per_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products invoiced per branch."""
    return approx.approx_distinct_products_per_branch(_invoices(spark, source_dir))


def approx_daily_sales_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line quantity per branch."""
    return approx.approx_daily_sales_quantiles(_invoices(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all invoice lines."""
    inv = _invoices(spark, source_dir)
    total = inv.where(F.col("product_code").isNotNull()).count()
    return approx.heavy_hitter_products(inv, total, share)


def cycle_count_sample(
    spark: SparkSession, source_dir: str, fraction: float = 0.02, seed: int = 42
) -> DataFrame:
    """Repeatable random sample of quants for a physical count."""
    quants = Sources.read(spark, source_dir, ("stock_quants",)).stock_quants
    return approx.cycle_count_sample(quants, fraction, seed)


# Replenishment and stock age -------------------------------------------------


def dc_stock_allocation(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, target_days: float = 30
) -> DataFrame:
    """Centre stock allocated to branches by shortfall."""
    src = Sources.read(spark, source_dir, ("stock_snapshots", "invoices"))
    rates = demand.sales_velocity(src.invoices, resolve_as_of(src.invoices, as_of), (60,))
    return allocation.dc_stock_allocation(src.stock_snapshots, rates, target_days)


def branch_rebalancing(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Whole-unit transfers of each product from branches with surplus
    stock to branches short of it."""
    src = Sources.read(spark, source_dir, ("stock_snapshots", "invoices"))
    return allocation.branch_rebalancing(src.stock_snapshots, src.invoices, resolve_as_of(src.invoices, as_of))


def _physical_on_hand(stock_snapshots: DataFrame) -> DataFrame:
    """Positive physical stock per product and branch, both views summed."""
    return (
        stock_snapshots.where(F.col("branch").isNotNull())
        .groupBy(F.col("product").alias("product_code"), F.col("branch").alias("branch_code"))
        .agg(F.sum("physical").alias("on_hand"))
        .where(F.col("on_hand") > 0)
    )


def fifo_stock_age(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Age of the oldest receipt still needed to explain stock on hand."""
    src = Sources.read(
        spark, source_dir, ("stock_snapshots", "stock_moves", "erp_products", "erp_locations", "erp_branches", "invoices")
    )
    day = resolve_as_of(src.invoices, as_of)
    return allocation.fifo_stock_age(
        _physical_on_hand(src.stock_snapshots), src.stock_moves, src.erp_products, src.erp_locations,
        src.erp_branches, day,
    )


def stock_age_profile(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Stock on hand per key split into receipt age buckets, FIFO."""
    src = Sources.read(
        spark, source_dir, ("stock_snapshots", "stock_moves", "erp_products", "erp_locations", "erp_branches", "invoices")
    )
    day = resolve_as_of(src.invoices, as_of)
    return allocation.stock_age_profile(
        _physical_on_hand(src.stock_snapshots), src.stock_moves, src.erp_products, src.erp_locations,
        src.erp_branches, day,
    )


# Forecasting and movement classes --------------------------------------------


def demand_forecast(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, horizon_days: int = 28
) -> DataFrame:
    """Daily demand forecast per key for the coming ``horizon_days`` days."""
    src = Sources.read(spark, source_dir, ("invoices", "product_master"))
    day = resolve_as_of(src.invoices, as_of)
    return forecast.demand_forecast(src.invoices, src.product_master, day, horizon_days)


def slow_mover_clusters(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Movement classes of stocked keys from rates, cover and recency."""
    src = Sources.read(
        spark,
        source_dir,
        ("stock_snapshots", "invoices", "stock_moves", "purchase_lines", "pickings", "erp_products", "erp_locations", "erp_branches"),
    )
    day = resolve_as_of(src.invoices, as_of)
    on_hand = stock.stock_on_hand_merged(src.stock_snapshots).where(
        F.col("product_code").isNotNull() & F.col("branch_code").isNotNull()
    )
    rates = demand.sales_velocity(src.invoices, day, (60, 180))
    last_sale = recency.last_sale_date(
        demand.last_invoice_date(src.invoices),
        recency.last_move_issue(src.stock_moves, src.erp_products, src.erp_locations, src.erp_branches),
        null_wins=False,
    )
    last_receipt = recency.last_purchase_date(
        recency.last_order_receipt(src.purchase_lines, src.pickings, src.erp_products, src.erp_branches),
        recency.last_move_receipt(src.stock_moves, src.erp_products, src.erp_locations, src.erp_branches),
        null_wins=False,
    )
    features = forecast.movement_features(on_hand, rates, last_sale, last_receipt, day)
    return forecast.slow_mover_clusters(features)
