"""Approximate summaries of the invoice lines, and the cycle-count sample.

Each uses Spark's mergeable aggregates, so partial results are combined
map-side and the shuffle carries one small sketch per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_products_per_branch(invoices: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct products per branch (HyperLogLog++).

    ``relative_error`` is the sketch's standard error; at 0.01 estimates
    stay well within 5% of the exact count.
    """
    return invoices.groupBy("branch_code").agg(
        F.approx_count_distinct("product_code", rsd=relative_error).cast("double").alias("products_estimate")
    )


def approx_daily_sales_quantiles(
    invoices: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of invoice line quantity per branch.

    ``percentile_approx`` with ``accuracy`` 10000 keeps the rank error
    under 1/10000 of the branch's lines.
    """
    q = F.percentile_approx(F.col("quantity_invoiced").cast("double"), list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return invoices.groupBy("branch_code").agg(q.alias("_q")).select(
        "branch_code", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )


def heavy_hitter_products(invoices: DataFrame, total_lines: int, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the invoice lines with a
    product code, with their line counts.

    Counting per product is one aggregation with map-side partial counts,
    so even the hottest product costs one small row per task; the counts
    are exact, which is within any stated error.
    """
    threshold = share * total_lines
    counts = (
        invoices.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.where(F.col("_n") >= F.lit(threshold)).select(
        "product_code", F.col("_n").cast("double").alias("estimated_lines")
    )


def cycle_count_sample(stock_quants: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Each quant chosen independently with probability ``fraction``.

    The draw for a quant is a hash of its id and the seed, mapped to [0, 1),
    so the same seed and input give the same sample however the input is
    partitioned or ordered.
    """
    unit = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return stock_quants.where(unit < F.lit(float(fraction))).select(
        "id", "product_id", "location_id", F.col("quantity").cast("double").alias("quantity")
    )
