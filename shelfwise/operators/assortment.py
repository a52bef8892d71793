"""Products that a branch lacks, judged by the branches that resemble it.

Branches are few, products many: what all branches have in common fits one small
matrix, and each product is then weighed for all branches at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _common_products(products: DataFrame, n: int) -> np.ndarray:
    """How many products each two of ``n`` branches both sell."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.zeros((n, n), np.int64)
        for batch in batches:
            for sold in batch["sold_at"]:
                common[np.ix_(sold, sold)] += 1
        a, b = np.nonzero(common)
        yield pd.DataFrame({"a": a, "b": b, "n": common[a, b]})

    pairs = products.select("sold_at").mapInPandas(counted, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    common = np.zeros((n, n))
    for a, b, both in pairs.collect():
        common[a, b] = both
    return common


def branch_assortment_gaps(
    invoices: DataFrame, merged_on_hand: DataFrame, as_of: dt.date, days: int = 90, k: int = 10
) -> DataFrame:
    """Per branch, the ``k`` products it neither sells nor stocks that should sell
    best there.

    Branches are alike by the share of their products that both sell.  What a
    product should sell at a branch is its share of other branches' sales, weighted
    by that likeness, times the branch's own sales.
    """
    window = F.col("invoice_date").between(F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1))
    sold = (
        invoices.where(window & F.col("product_code").isNotNull() & F.col("branch_code").isNotNull())
        .groupBy("product_code", "branch_code")
        .agg(F.sum("quantity_invoiced").alias("q"))
        .where("q > 0")
        .checkpoint()
    )
    # One row per branch, like everything the driver holds here.
    branches = sold.groupBy("branch_code").agg(F.sum("q").cast("double").alias("total")).orderBy("branch_code").toPandas()
    n, totals = len(branches), branches["total"].to_numpy(float)
    numbers = F.broadcast(sold.sparkSession.createDataFrame(list(zip(branches["branch_code"], range(n), strict=True)), "branch_code string, number int"))
    stocked = merged_on_hand.where("physical_stock > 0").select("product_code", "branch_code", F.lit(None).cast("double").alias("q"))
    rows = sold.withColumn("q", F.col("q").cast("double")).union(stocked).join(numbers, "branch_code")
    selling = F.col("q").isNotNull()
    # Arrays of at most one entry per branch; both lists are in the same order.
    entries = F.array_sort(F.collect_list(F.when(selling, F.struct("number", "q"))))
    products = (
        rows.groupBy("product_code")
        .agg(entries.alias("sold"), F.collect_list(F.when(~selling, F.col("number"))).alias("stocked_at"))
        .where(F.size("sold") > 0)
        .select("product_code", F.col("sold.number").alias("sold_at"), F.col("sold.q").alias("quantities"), "stocked_at")
        .checkpoint()
    )
    common = _common_products(products, n)
    size = np.diag(common)
    alike = common / np.maximum(size[:, None] + size - common, 1)
    np.fill_diagonal(alike, 0)
    weights = alike / np.maximum(alike.sum(axis=0), 1e-300)

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples():
                share = np.asarray(row.quantities) / totals[row.sold_at]
                quantity = np.round(totals * (share @ weights[row.sold_at]), 6)
                quantity[row.sold_at] = 0
                quantity[np.asarray(row.stocked_at, int)] = 0
                at = np.flatnonzero(quantity > 0)
                found.append(pd.DataFrame({"number": at, "product_code": row.product_code, "expected_quantity": quantity[at], "selling_branches": len(row.sold_at)}))
            if found:
                best = pd.concat(found).sort_values(["number", "expected_quantity", "product_code"], ascending=[True, False, True])
                yield best.groupby("number").head(k)

    best = Window.partitionBy("branch_code").orderBy(F.desc("expected_quantity"), "product_code")
    return (
        products.mapInPandas(expected, "number int, product_code string, expected_quantity double, selling_branches long")
        .join(numbers, "number")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("branch_code", "rank", "product_code", "expected_quantity", "selling_branches")
    )
