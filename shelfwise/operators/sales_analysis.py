"""Analyses of invoiced demand: trends, returns, weekly and monthly
totals, weekday profiles, category mix, late-arrival restatement, best
sellers, ABC classes, anomalous days and smoothed demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import K, exact_sum, safe_ratio
from shelfwise.functions.ordering import rank_with_running_sum
from shelfwise.operators.demand import sales_velocity


def _in_days_before(as_of: dt.date, days: int):
    """Invoice dates from ``as_of - days`` to ``as_of - 1``, inclusive."""
    return F.col("invoice_date").between(F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1))


def sales_trend(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """7-day against 30-day rate per key: difference and ratio."""
    v = sales_velocity(invoices, as_of, (7, 30))
    return v.select(
        *K, "avg_day_7", "avg_day_30",
        (F.col("avg_day_7") - F.col("avg_day_30")).alias("velocity_change"),
        safe_ratio("avg_day_7", "avg_day_30").alias("trend_ratio"),
    )


def return_rate(invoices: DataFrame) -> DataFrame:
    """Share of invoiced quantity that came back, per product."""
    q = F.col("quantity_invoiced")
    sold = F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0))
    returned = F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0))
    out = (
        invoices.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(sold.cast("double").alias("sold_quantity"), returned.cast("double").alias("returned_quantity"))
    )
    return out.withColumn("return_rate", safe_ratio("returned_quantity", "sold_quantity"))


def weekly_sales_by_branch(invoices: DataFrame) -> DataFrame:
    """Net quantity, lines and distinct products per branch and ISO week
    (weeks start on Monday)."""
    week = F.date_trunc("week", F.col("invoice_date")).cast("date")
    return (
        invoices.where(F.col("invoice_date").isNotNull())
        .groupBy("branch_code", week.alias("week_start"))
        .agg(
            exact_sum("quantity_invoiced").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("product_code").alias("products"),
        )
    )


def weekday_sales_profile(invoices: DataFrame, as_of: dt.date, weeks: int = 52) -> DataFrame:
    """Net quantity per branch and ISO weekday (1 = Monday .. 7 = Sunday)
    over the ``weeks`` whole weeks before ``as_of``, so every weekday occurs
    equally often.  ``average_quantity`` is the quantity per occurrence of
    the weekday and ``share`` its part of the branch's quantity (NULL when
    the branch nets to zero).  Lines reduce map-side to one partial row per
    branch and weekday; the share window holds at most seven rows."""
    if weeks <= 0:
        raise ValueError("weeks must be positive")
    per_day = (
        invoices.where(_in_days_before(as_of, 7 * weeks))
        .groupBy("branch_code", (F.weekday("invoice_date") + 1).alias("iso_weekday"))
        .agg(F.sum("quantity_invoiced").alias("_q"), F.count(F.lit(1)).alias("lines"))
    )
    total = F.sum("_q").over(Window.partitionBy("branch_code"))
    return per_day.select(
        "branch_code",
        "iso_weekday",
        F.col("_q").cast("double").alias("quantity"),
        "lines",
        (F.col("_q").cast("double") / F.lit(float(weeks))).alias("average_quantity"),
        F.when(total != 0, F.col("_q").cast("double") / total.cast("double")).alias("share"),
    )


def monthly_sales_rollup(invoices: DataFrame) -> DataFrame:
    """Monthly net quantity by branch, with month totals and a grand total."""
    month = F.trunc(F.col("invoice_date"), "month")
    rolled = (
        invoices.where(F.col("invoice_date").isNotNull())
        .rollup(month.alias("month"), "branch_code")
        .agg(
            exact_sum("quantity_invoiced").alias("quantity"),
            F.count(F.lit(1)).alias("lines"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "branch").when(F.col("_gid") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "month", "branch_code", "quantity", "lines")


def top_products_per_branch(invoices: DataFrame, as_of: dt.date, days: int = 90, top: int = 10) -> DataFrame:
    """The ``top`` best-selling products of each branch over ``days`` days.

    Lines are summed per branch and product first, so the ranking window
    sees one row per product of a branch, however many lines it has.
    """
    totals = (
        invoices.where(F.col("product_code").isNotNull() & F.col("branch_code").isNotNull() & _in_days_before(as_of, days))
        .groupBy("branch_code", "product_code")
        .agg(F.sum("quantity_invoiced").alias("_q"))
    )
    w = Window.partitionBy("branch_code").orderBy(F.col("_q").desc(), F.col("product_code").asc())
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("branch_code", F.col("rank").cast("int"), "product_code", F.col("_q").cast("double").alias("quantity"))
    )


def _share(part, whole):
    """``part / whole`` of two exact sums, as doubles; NULL when ``whole`` is 0."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def category_sales_mix(invoices: DataFrame, product_master: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Each category's part of a branch's net sales against its part of the
    whole chain's, over the ``days`` days before ``as_of``.

    A product's category is the smallest of its master rows' categories;
    products with none form a NULL category.  Lines without a product or a
    branch are left out.  ``branch_share`` and ``chain_share`` are NULL when
    the branch or the chain nets to zero, and ``mix_index`` is their ratio
    (above 1: the branch sells relatively more of the category).  Lines
    reduce map-side to one row per branch and product before the catalogue
    join; the share windows then see one row per category of a branch, and
    the chain total one row per category.
    """
    sales = (
        invoices.where(F.col("product_code").isNotNull() & F.col("branch_code").isNotNull() & _in_days_before(as_of, days))
        .groupBy("branch_code", "product_code")
        .agg(F.sum("quantity_invoiced").alias("_q"))
    )
    categories = product_master.groupBy(F.col("default_code").alias("product_code")).agg(
        F.min("product_category").alias("product_category")
    )
    mix = (
        sales.join(categories, "product_code", "left")
        .groupBy("branch_code", "product_category")
        .agg(F.sum("_q").alias("_q"))
    )
    chain = (
        mix.groupBy(F.col("product_category").alias("_category"))
        .agg(F.sum("_q").alias("_chain"))
        .withColumn("_total", F.sum("_chain").over(Window.partitionBy()))
    )
    branch_total = F.sum("_q").over(Window.partitionBy("branch_code"))
    return (
        mix.join(chain, mix["product_category"].eqNullSafe(chain["_category"]))
        .select(
            "branch_code",
            "product_category",
            F.col("_q").cast("double").alias("quantity"),
            _share(F.col("_q"), branch_total).alias("branch_share"),
            _share(F.col("_chain"), F.col("_total")).alias("chain_share"),
        )
        .withColumn("mix_index", safe_ratio("branch_share", "chain_share"))
    )


def sales_restatement(invoices: DataFrame, as_of: dt.date, lookback_days: int = 90, window_days: int = 7) -> DataFrame:
    """How much of a trailing sales window had arrived when a report ran.

    For every report date ``d`` in the ``lookback_days`` days before
    ``as_of`` and every feed: ``known_at_report`` is the net quantity dated
    ``d - window_days`` to ``d - 1`` among lines loaded before ``d``, and
    ``known_now`` the same over all lines; ``completeness`` is their ratio
    (NULL when ``known_now`` is 0).  Late lines make trailing rates read low
on the day they are computed; this measures by how much.

    A line that is sent again replaces its earlier version from the day it
    arrives; exact repeats count once, and a line without an id is a line of
    its own.  Versions reduce map-side to one row per feed, invoice day,
    arrival and replacement day, and only those rows are expanded to the
    ``window_days`` report dates they count for.
    """
    if lookback_days <= 0 or window_days <= 0:
        raise ValueError("lookback_days and window_days must be positive")
    first = F.date_sub(F.lit(as_of), lookback_days)
    last = F.date_sub(F.lit(as_of), 1)
    # The later version comes last, by the order that also decides the current lines.
    order = ("loaded_at", "quantity_invoiced", "invoice_number", "product_code", "branch_code", "invoice_date")
    line = Window.partitionBy("source_system", "line_id", "_own").orderBy(*order)
    versions = invoices.withColumn("_own", F.when(F.col("line_id").isNull(), F.monotonically_increasing_id()))
    versions = versions.select(
        "source_system", "invoice_date", "quantity_invoiced",
        F.to_date("loaded_at").alias("_arrival"),
        F.to_date(F.lead("loaded_at").over(line)).alias("_replaced"),
        F.lead(F.lit(True)).over(line).isNull().alias("_current"),
    )
    daily = (
        versions.where(F.col("invoice_date").between(F.date_sub(first, window_days), F.date_sub(F.lit(as_of), 2)))
        .groupBy("source_system", "invoice_date", "_arrival", "_replaced", "_current")
        .agg(F.sum("quantity_invoiced").alias("_q"))
    )
    report_date = F.explode(
        F.sequence(F.date_add("invoice_date", 1), F.date_add("invoice_date", window_days))
    ).alias("report_date")
    expanded = daily.select("source_system", "_arrival", "_replaced", "_current", "_q", report_date)
    known = (F.col("_arrival") < F.col("report_date")) & (F.col("_current") | (F.col("_replaced") >= F.col("report_date")))
    agg = (
        expanded.where(F.col("report_date").between(first, last))
        .withColumn("_known", F.coalesce(known, F.lit(False)))
        .where("_known or _current")
        .groupBy("source_system", "report_date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("_known"), F.col("_q"))), F.lit(0)).cast("double").alias("known_at_report"),
            F.coalesce(F.sum(F.when(F.col("_current"), F.col("_q"))), F.lit(0)).cast("double").alias("known_now"),
        )
    )
    return agg.withColumn("completeness", safe_ratio("known_at_report", "known_now"))


def abc_classification(
    invoices: DataFrame, as_of: dt.date, days: int = 90, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Class A, B or C per product by its share of net sales over ``days``.

    Products with positive sales are ranked by sales descending, then code;
    a product is A while the share of the products before it is under
    ``a_share``, B under ``b_share``, else C.  Ranks and running sums are
    computed over a range-partitioned sort, and the sums stay exact.
    """
    sales = (
        invoices.where(F.col("product_code").isNotNull() & _in_days_before(as_of, days))
        .groupBy("product_code")
        .agg(F.sum("quantity_invoiced").alias("_s"))
        .where(F.col("_s") > 0)
    )
    ranked = rank_with_running_sum(
        sales, [F.col("_s").desc(), F.col("product_code").asc()], "_s", rank="rank", running="_run", total="_total"
    )
    share = F.col("_run").cast("double") / F.col("_total").cast("double")
    prior = share - F.col("_s").cast("double") / F.col("_total").cast("double")
    cls = F.when(prior < a_share, "A").when(prior < b_share, "B").otherwise("C")
    return ranked.select(
        "product_code",
        F.col("_s").cast("double").alias("sales_90"),
        "rank",
        share.alias("cumulative_share"),
        cls.alias("abc_class"),
    )


def sales_anomaly_detection(invoices: DataFrame, as_of: dt.date, days: int = 90, sigmas: int = 3) -> DataFrame:
    """Days whose net sales of a key exceed the key's mean by more than
    ``sigmas`` population standard deviations, over the last ``days`` days.

    Days without sales count as zero.  Daily totals are scaled to whole
    numbers of 1/10000 units, so the test ``x - mean > sigmas * sd`` is
    decided exactly as ``n*x - S > 0 and (n*x - S)**2 > sigmas**2 * (n*S2 -
    S**2)`` with ``S`` and ``S2`` the sums of the values and their squares.
    Only days with sales are materialised; a key's zero days are generated
    only when a zero itself is anomalous (possible when returns make the
    mean strongly negative), from the at most ``days`` dates the key has.
    """
    n = F.lit(days).cast("decimal(38,0)")
    scale = 10000.0
    daily = (
        invoices.where(F.col("product_code").isNotNull() & F.col("branch_code").isNotNull() & _in_days_before(as_of, days))
        .groupBy(*K, "invoice_date")
        .agg(F.sum("quantity_invoiced").alias("q"))
        .withColumn("_x", (F.col("q") * F.lit(10000)).cast("decimal(38,0)"))
    )
    stats = daily.groupBy(*K).agg(
        F.sum("_x").cast("decimal(38,0)").alias("_s"),
        F.sum(F.col("_x") * F.col("_x")).cast("decimal(38,0)").alias("_s2"),
        F.count(F.lit(1)).alias("_days"),
        F.collect_list("invoice_date").alias("_dates"),
    )
    spread = (n * F.col("_s2") - F.col("_s") * F.col("_s")).cast("decimal(38,0)")
    stats = stats.select(
        *K, "_s", "_days", "_dates", spread.alias("_spread"),
        (F.col("_s").cast("double") / F.lit(days * scale)).alias("mean_90"),
        (F.sqrt(spread.cast("double")) / F.lit(days * scale)).alias("sd_90"),
    )

    def anomalous(x):
        d = (n * x - F.col("_s")).cast("decimal(38,0)")
        bound = (F.lit(sigmas * sigmas).cast("decimal(38,0)") * F.col("_spread")).cast("decimal(38,0)")
        return (F.col("_spread") > 0) & (d > 0) & ((d * d).cast("decimal(38,0)") > bound)

    dated = daily.join(stats.drop("_dates"), K).where(anomalous(F.col("_x"))).select(
        *K, "invoice_date", F.col("q").cast("double").alias("quantity"), "mean_90", "sd_90"
    )
    all_days = F.sequence(F.date_sub(F.lit(as_of), days), F.date_sub(F.lit(as_of), 1))
    zero = stats.where((F.col("_days") < days) & anomalous(F.lit(0).cast("decimal(38,0)"))).select(
        *K, F.explode(F.array_except(all_days, F.col("_dates"))).alias("invoice_date"),
        F.lit(0.0).alias("quantity"), "mean_90", "sd_90",
    )
    return dated.unionByName(zero).withColumn("z", (F.col("quantity") - F.col("mean_90")) / F.col("sd_90"))


def exponential_smoothing_demand(invoices: DataFrame, as_of: dt.date, alpha: float = 0.3) -> DataFrame:
    """Exponentially smoothed daily demand per key, as of the day before ``as_of``.

    The series runs from the key's first invoice date to ``as_of - 1`` with
    zeros on days without sales; the level starts at the first day's value
    and each day becomes ``alpha * x + (1 - alpha) * level``.  Unrolled, the
    final level is a weighted sum of the daily totals, ``alpha * (1 -
    alpha) ** age`` for each day (``(1 - alpha) ** age`` for the first), so
    it is one aggregation over the days with sales; zero days add nothing.
    """
    end = F.date_sub(F.lit(as_of), 1)
    daily = (
        invoices.where(F.col("invoice_date").isNotNull() & (F.col("invoice_date") < F.lit(as_of)))
        .groupBy(*K, "invoice_date")
        .agg(F.sum("quantity_invoiced").cast("double").alias("x"))
    )
    age = F.datediff(end, F.col("invoice_date"))
    term = F.pow(F.lit(1.0 - alpha), age.cast("double")) * F.col("x")
    # Every day weighs alpha * decay; the first day gets (1 - alpha) * decay more.
    first_term = F.min_by(term, F.col("invoice_date"))
    return daily.groupBy(*K).agg(
        (F.datediff(end, F.min("invoice_date")) + 1).cast("int").alias("days"),
        (F.lit(alpha) * F.sum(term) + F.lit(1.0 - alpha) * first_term).alias("level"),
    )
