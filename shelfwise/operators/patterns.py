"""Patterns in sales: products bought together, and lasting shifts of demand."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import K

#: Invoices whose products one task gathers in a tree before they are exchanged.
_INVOICES_PER_TASK = 50_000


def bought_together(invoices: DataFrame, min_invoices: int = 5) -> DataFrame:
    """All sets of two or more products that are together on at least
    ``min_invoices`` invoices, with their lift: how much more often than if
    customers chose each product by itself.

    Frequent sets are found by FP-growth, which divides the invoices among tasks
    by the items that sets end with, so that a product on very many invoices does
    not gather them in one task.
    """
    named = F.col("invoice_number").isNotNull() & F.col("product_code").isNotNull() & (F.col("quantity_invoiced") > 0)
    baskets = (
        invoices.where(named).groupBy("source_system", "invoice_number").agg(F.collect_set("product_code").alias("items")).checkpoint()
    )
    n = baskets.count()
    shares = baskets.select(F.explode("items").alias("item")).groupBy("item").agg((F.count("*") / n).alias("share"))
    # Invoices of one product are in no set.
    several = baskets.where(F.size("items") > 1)
    m = several.count()
    tasks = m // _INVOICES_PER_TASK + 1
    growth = FPGrowth(
        # Half an invoice below the least count, so that rounding can't shift it.
        minSupport=min(1.0, (min_invoices - 0.5) / max(m, 1)),
        numPartitions=max(tasks, int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    frequent = growth.fit(several.repartition(tasks)).freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= min_invoices))
    frequent = frequent.select(F.array_sort("items").alias("items"), F.col("freq").alias("invoices")).checkpoint()
    return (
        frequent.select("items", "invoices", F.explode("items").alias("item"))
        .join(shares, "item")
        .groupBy("items", "invoices")
        .agg(F.product("share").alias("expected"))
        .select("items", "invoices", (F.col("invoices") / n / F.col("expected")).alias("lift"))
    )


WEEKS, SHORTEST = 52, 8


def steady_runs(weeks: list[int], shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """Split weekly quantities into runs of steady level: (first week, length).

    A run is split where the squared distances to both parts' means are least, if
    the means then differ by more than four standard errors.  Quantities are whole
    numbers, so that all comparisons are exact.
    """
    n = len(weeks)
    total, squares = sum(weeks), sum(x * x for x in weeks)
    best, before = None, sum(weeks[: shortest - 1])
    for a in range(shortest, n - shortest + 1):
        before += weeks[a - 1]
        b, after = n - a, total - before
        # The squared distances, times a and b; the products compare two splits.
        error = squares * a * b - before * before * b - after * after * a
        if best is None or error * best[1] * (n - best[1]) < best[0] * a * b:
            best = error, a, before
    if best is None:
        return [(0, n)]
    error, a, before = best
    b = n - a
    if (before * b - (total - before) * a) ** 2 * (n - 2) <= 16 * n * error:
        return [(0, n)]
    return steady_runs(weeks[:a], shortest) + [(a + i, length) for i, length in steady_runs(weeks[a:], shortest)]


def demand_level_shifts(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Periods of steady weekly demand per key over the 52 weeks before ``as_of``."""
    start = as_of - dt.timedelta(days=7 * WEEKS)
    week = F.floor(F.datediff("invoice_date", F.lit(start)) / 7).cast("int").alias("week")
    sold = (
        invoices.where(F.col("product_code").isNotNull() & F.col("branch_code").isNotNull())
        .where((F.col("invoice_date") >= F.lit(start)) & (F.col("invoice_date") < F.lit(as_of)))
        .groupBy(*K, week)
        .agg((F.sum("quantity_invoiced") * 10_000).cast("long").alias("quantity"))
        .groupBy(*K)
        .agg(F.collect_list("week").alias("weeks"), F.collect_list("quantity").alias("quantities"))
    )

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                weeks = [0] * WEEKS
                for at, quantity in zip(row.weeks, row.quantities, strict=True):
                    weeks[at] = int(quantity)
                for first, length in steady_runs(weeks):
                    mean = sum(weeks[first : first + length]) / length / 10_000
                    rows.append((row.product_code, row.branch_code, start + dt.timedelta(days=7 * first), length, mean))
            yield pd.DataFrame(rows, columns=[*K, "level_start", "weeks", "weekly_quantity"])

    return sold.mapInPandas(runs, "product_code string, branch_code string, level_start date, weeks int, weekly_quantity double")
