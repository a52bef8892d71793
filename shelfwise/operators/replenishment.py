"""Replenishment planning: safety stock and reorder points from how much
demand and supplier lead times vary, and a replay of past demand against them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import K, exact_sum
from shelfwise.operators.forecast import daily_quantities
from shelfwise.operators.lookups import SYSTEM_A, branches_of
from shelfwise.operators.purchasing import purchase_receipt_lead_time

DEMAND_DAYS = 90


def demand_variation(invoices: DataFrame, as_of: dt.date, days: int = DEMAND_DAYS) -> DataFrame:
    """Mean and population standard deviation of each key's net quantity over
    the ``days`` days before ``as_of``, for keys that sold on balance.

    Days without sales count as zero: they add nothing to the sum and to the
    sum of squares, so no rows are made for them.  The sums are exact, which
    keeps the variance from turning negative.
    """
    window = F.col("invoice_date").between(F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1))
    coded = F.col("product_code").isNotNull() & F.col("branch_code").isNotNull()
    q = F.col("quantity").cast("decimal(17,4)")
    sums = daily_quantities(invoices.where(window & coded)).groupBy(*K).agg(
        F.sum(q).cast("decimal(17,4)").alias("s1"), F.sum(q * q).cast("decimal(33,8)").alias("s2")
    )
    spread = (F.lit(days) * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
    return sums.where(F.col("s1") > 0).select(
        *K, (F.col("s1").cast("double") / days).alias("daily_demand"), (F.sqrt(spread) / days).alias("demand_deviation")
    )


def supplier_lead_times(purchase_lines: DataFrame, pickings: DataFrame, erp_branches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean and population standard deviation of the days from order to first
    receipt: per ordering branch, and over all orders (one row).

    An order counts once for each branch it has lines for; receipts before
    the order's date count as zero days.
    """
    dated = purchase_receipt_lead_time(purchase_lines, pickings).where(F.col("lead_time_days").isNotNull())
    orders = dated.select("order_name", F.greatest(F.col("lead_time_days"), F.lit(0)).alias("took"))
    measures = [F.avg("took").alias("mean"), F.stddev_pop("took").alias("deviation")]
    ordering = (
        purchase_lines.select("order_name", "branch_id").distinct()
        .join(branches_of(erp_branches, SYSTEM_A), "branch_id")
        .where(F.col("branch_code").isNotNull())
        .select("branch_code", "order_name").distinct()
    )
    return orders.join(ordering, "order_name").groupBy("branch_code").agg(*measures), orders.agg(*measures)


def stock_levels(
    invoices: DataFrame,
    purchase_lines: DataFrame,
    pickings: DataFrame,
    erp_branches: DataFrame,
    as_of: dt.date,
    z: float = 1.645,
) -> DataFrame:
    """Daily demand, lead time, safety stock and reorder point per key.

    Demand during a lead time varies with both: its variance is the lead time
    times the daily variance, plus the squared demand times the variance of
    the lead time.  ``z`` standard deviations of it are kept as safety stock
    (1.645: one shortage in twenty lead times).  Branches that never ordered
    take the lead times of all orders.
    """
    by_branch, overall = supplier_lead_times(purchase_lines, pickings, erp_branches)
    usual = overall.select(F.struct(F.coalesce("mean", F.lit(0.0)).alias("mean"), F.coalesce("deviation", F.lit(0.0)).alias("deviation"))).scalar()
    branches = by_branch.select("branch_code", F.struct("mean", "deviation").alias("lead"))
    rows = (
        demand_variation(invoices, as_of)
        .join(branches, "branch_code", "left")
        .withColumn("lead", F.coalesce("lead", usual))
    )
    from_demand = F.col("lead.mean") * F.pow("demand_deviation", F.lit(2.0))
    from_lead = F.pow("daily_demand", F.lit(2.0)) * F.pow("lead.deviation", F.lit(2.0))
    safety = F.lit(z) * F.sqrt(from_demand + from_lead)
    return rows.select(
        *K,
        "daily_demand",
        F.col("lead.mean").alias("lead_time_days"),
        safety.alias("safety_stock"),
        (F.col("daily_demand") * F.col("lead.mean") + safety).alias("reorder_point"),
    )


def replenishment_plan(levels: DataFrame, merged_on_hand: DataFrame, transit: DataFrame, open_po: DataFrame) -> DataFrame:
    """``stock_levels`` with what is available (sellable, in transit and on
    order) and the quantity missing to the reorder point."""
    ordered = open_po.groupBy(*K).agg(exact_sum("purchase_quantity_po").alias("ordered"))
    zero = F.lit(0.0)
    available = F.coalesce("sales_stock", zero) + F.coalesce("transit_quantity", zero) + F.coalesce("ordered", zero)
    return (
        levels.join(merged_on_hand.select(*K, "sales_stock"), K, "left")
        .join(transit, K, "left")
        .join(ordered, K, "left")
        .select(*levels.columns, available.alias("available"))
        .withColumn("order_quantity", F.greatest(zero, F.col("reorder_point") - F.col("available")))
    )


def _replayed(keys: pd.DataFrame, days: int) -> pd.DataFrame:
    """Replay all keys of a batch day by day, in ten-thousandths of a unit."""
    n = len(keys)
    demand = np.zeros((n, days), np.int64)
    for i, (on, sold) in enumerate(zip(keys["days"], keys["quantities"], strict=True)):
        demand[i, on] = np.maximum(sold, 0)
    lead, point, target = (keys[c].to_numpy() for c in ("lead", "reorder_at", "order_up_to"))
    stock, ordered = target.copy(), np.zeros(n, np.int64)
    # Orders by the day they are due; the last column takes those due later.
    due = np.zeros((n, days + 1), np.int64)
    served, closing, short, orders = (np.zeros(n, np.int64) for _ in range(4))
    for day in range(days):
        stock += due[:, day]
        ordered -= due[:, day]
        sold = np.minimum(stock, demand[:, day])
        stock -= sold
        served += sold
        short += sold < demand[:, day]
        low = np.flatnonzero(stock + ordered <= point)
        missing = target[low] - stock[low] - ordered[low]
        due[low, np.minimum(day + lead[low] + 1, days)] += missing
        ordered[low] += missing
        orders[low] += 1
        closing += stock
    total = demand.sum(axis=1)
    return keys[K].assign(demand=total, served=served, days_short=short, orders=orders, closing=closing)


def replenishment_simulation(levels: DataFrame, invoices: DataFrame, as_of: dt.date, days: int = 90, cycle_days: int = 30) -> DataFrame:
    """What service and stock the reorder points in ``levels`` would have given
    over the ``days`` days before ``as_of``.

    Stock starts at the order-up-to level, the reorder point plus ``cycle_days``
    days of demand.  Whenever stock and open orders are at the reorder point or
    below it, the rest is ordered and arrives after the lead time and one day.
    Demand beyond the stock is lost.
    """
    start = as_of - dt.timedelta(days=days)
    nearest = lambda c: F.when(F.abs(c - F.round(c)) <= 1e-6, F.round(c)).otherwise(F.ceil(c)).cast("long")
    # One array of at most ``days`` days per key.
    sold = (
        daily_quantities(invoices.where((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(as_of))))
        .groupBy(*K)
        .agg(
            F.collect_list(F.datediff("invoice_date", F.lit(start))).alias("days"),
            F.collect_list((F.col("quantity") * 10_000).cast("long")).alias("quantities"),
        )
    )
    none = lambda kind: F.array().cast(f"array<{kind}>")
    keys = (
        levels.select(*K, "daily_demand", nearest(F.col("lead_time_days")).alias("lead"), nearest(F.col("reorder_point")).alias("point"))
        .withColumn("target", nearest(F.col("point") + cycle_days * F.col("daily_demand")))
        .join(sold, K, "left")
        .select(
            *K, "lead", (F.col("point") * 10_000).alias("reorder_at"), (F.col("target") * 10_000).alias("order_up_to"),
            F.coalesce("days", none("int")).alias("days"), F.coalesce("quantities", none("long")).alias("quantities"),
        )
    )
    schema = "product_code string, branch_code string, demand long, served long, days_short long, orders long, closing long"
    totals = keys.mapInPandas(lambda batches: (_replayed(batch, days) for batch in batches), schema)
    units = lambda c: F.col(c) / 10_000.0
    return totals.select(
        *K, units("demand").alias("demand"), units("served").alias("served"),
        F.try_divide(F.col("served").cast("double"), F.col("demand").cast("double")).alias("fill_rate"),
        "days_short", "orders", (units("closing") / days).alias("average_stock"),
    )
