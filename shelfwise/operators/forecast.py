"""Demand forecasting and movement classes per product and branch.

The forecast is exponentially smoothed demand shaped by a day-of-week
profile that blends the key's own with its product category's.  Movement classes come from k-means over sales rates,
stock cover and recency (Spark ML), with clusters named by their sales
rate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import K, calendar_days, exact_sum, stable_sum


def _weekday_profile(daily: DataFrame, group: str | list[str], name: str) -> DataFrame:
    """One row per group: the quantity by weekday (0 = Monday), its total and
    the active days, as the struct ``name``.  A weekday with more returns than
    sales counts as zero, so that shares lie between 0 and 1; groups without a
    positive total have none."""
    weekday = (F.dayofweek("invoice_date") + 5) % 7
    keys = [group] if isinstance(group, str) else group
    days = daily.groupBy(*keys, weekday.alias("weekday")).agg(
        F.greatest(exact_sum("quantity"), F.lit(0.0)).alias("w"), F.count(F.lit(1)).alias("d")
    )
    profile = F.struct(
        F.map_from_entries(F.collect_list(F.struct("weekday", "w"))).alias("by_day"),
        F.sum("w").alias("total"),
        F.sum("d").alias("days"),
    )
    return days.groupBy(*keys).agg(profile.alias(name)).where(F.col(f"{name}.total") > 0)


def _factor(profile: str) -> Column:
    """Seven times the share of a day's weekday; NULL without a profile."""
    return 7.0 * F.coalesce(F.col(f"{profile}.by_day")[F.col("weekday")], F.lit(0.0)) / F.col(f"{profile}.total")


def daily_quantities(invoices: DataFrame) -> DataFrame:
    """Exact net quantity per key and day; rows without a date are left out."""
    dated = invoices.where(F.col("invoice_date").isNotNull())
    return dated.groupBy(*K, "invoice_date").agg(F.sum("quantity_invoiced").alias("quantity"))


# Newer sales weigh more: each day counts one percent less than the next.
ALPHA = 0.01
# Weight of the product's rate in all branches against a key's own, in days.
PRIOR_DAYS = 14.0


def demand_levels(
    daily: DataFrame,
    origins: list[dt.date],
    alpha: float = ALPHA,
    prior_days: float = PRIOR_DAYS,
    beside: Callable[[dt.date], dict[str, Column]] = lambda origin: {},
) -> DataFrame:
    """Mean daily demand of each key as known at each origin: one row per
    origin and key sold before it, from days before the origin only.

    A day of age ``a`` (0 = the day before the origin) weighs
    ``(1 - alpha) ** a``, and days without sales count as zero from the key's
    first sale on.  The day of that sale only tells when selling began and is
    not counted: a rare product would else look like a regular one.  While a
    key has few days, its level is held towards the product's in all branches.

    All origins come out of one aggregation over the days.  ``beside`` names
    further aggregates per origin to return in the same rows.
    """
    quantity = F.col("quantity").cast("double")

    def known(origin: dt.date) -> Column:
        age = F.datediff(F.lit(origin), F.col("invoice_date")) - 1
        return stable_sum(F.when(age >= 0, F.pow(F.lit(1.0 - alpha), age) * quantity), 9)

    columns = {o: {"weighted": known(o), **beside(o)} for o in origins}
    # A key's days meet as narrow rows, and the least struct has Spark sort them, so
    # that a task holds the many sums of one key at a time, not those of all its keys.
    sums = daily.repartition(*K).groupBy(*K).agg(
        F.min(F.struct("invoice_date", quantity.alias("quantity"))).alias("begin"),
        *[c.alias(f"{name}_{i}") for i, o in enumerate(origins) for name, c in columns[o].items()],
    )
    extra = [name for name in columns[origins[0]] if name != "weighted"] if origins else []
    entries = [
        F.struct(F.lit(o).alias("origin"), *[F.col(f"{name}_{i}").alias(name) for name in ("weighted", *extra)])
        for i, o in enumerate(origins)
    ]
    begin = [F.col("begin.invoice_date").alias("first"), F.col("begin.quantity").alias("begin")]
    rows = sums.select(*K, *begin, F.explode(F.array(*entries)).alias("at")).select(*K, "first", "begin", "at.*")
    days = F.datediff("origin", "first") - 1
    kept = F.pow(F.lit(1.0 - alpha), days)
    rows = rows.where(F.col("first") < F.col("origin")).select(
        "origin", *K, *extra,
        (F.col("weighted") - kept * F.col("begin")).alias("weighted"),
        ((1.0 - kept) / alpha).alias("days"),
    )
    # At most one row per branch in a window.
    branches = Window.partitionBy("origin", "product_code")
    whole = lambda c: F.sum(F.col(c).cast("decimal(38,9)")).over(branches).cast("double")
    usual = F.coalesce(F.try_divide(whole("weighted"), whole("days")), F.lit(0.0))
    level = (F.col("weighted") + prior_days * usual) / (F.col("days") + prior_days)
    return rows.select("origin", *K, level.alias("level"), *extra)


def demand_forecast(
    invoices: DataFrame,
    product_master: DataFrame,
    as_of: dt.date,
    horizon_days: int = 28,
    alpha: float = ALPHA,
    season_weeks: int = 8,
    prior_days: float = 40.0,
) -> DataFrame:
    """Daily demand forecast for ``horizon_days`` from ``as_of`` for every key
    with dated sales before it.

    The forecast for a day is the key's level (see ``demand_levels``) times
    that weekday's factor, never below zero.  The
    factor moves from the category's profile to the key's own as the key
    gathers active days: with ``prior_days`` of them each counts one half.
    Seven days' factors sum to seven.
    """
    daily = daily_quantities(invoices.where(F.col("invoice_date") < F.lit(as_of)))
    season = daily.where(F.col("invoice_date") >= F.date_sub(F.lit(as_of), 7 * season_weeks))
    attrs = product_master.groupBy(F.col("default_code").alias("product_code")).agg(
        F.coalesce(F.min("product_category"), F.lit("")).alias("product_category")
    )
    # By product first, so that the join with the attributes sees few rows.
    per_product = season.groupBy("product_code", "invoice_date").agg(F.sum("quantity").alias("quantity"))
    shaped = attrs.join(_weekday_profile(per_product.join(attrs, "product_code"), "product_category", "category"), "product_category")
    grid = (
        demand_levels(daily, [as_of], alpha)
        .where(F.col("product_code").isNotNull() & F.col("branch_code").isNotNull())
        .join(_weekday_profile(season, K, "own"), K, "left")
        .join(shaped, "product_code", "left")
    )
    days = F.explode(F.sequence(F.lit(as_of), F.date_add(F.lit(as_of), horizon_days - 1))).alias("forecast_date")
    grid = grid.select(*K, "level", "own", "category", days).withColumn("weekday", (F.dayofweek("forecast_date") + 5) % 7)
    trust = F.coalesce(F.col("own.days") / (F.col("own.days") + prior_days), F.lit(0.0))
    usual = F.coalesce(_factor("category"), F.lit(1.0))
    factor = trust * F.coalesce(_factor("own"), F.lit(0.0)) + (1 - trust) * usual
    return grid.select(
        *K,
        "forecast_date",
        F.greatest(F.lit(0.0), F.col("level") * factor).alias("forecast_quantity"),
        "level",
        factor.alias("weekday_factor"),
    )


def demand_forecast_backtest(invoices: DataFrame, as_of: dt.date, weeks: int = 8) -> DataFrame:
    """What the forecast would have said at the start of each of the last
    ``weeks`` weeks, beside what was sold in it and in the week before.

    Weekday factors sum to seven over any week, so a week's forecast is seven
    times the level known at its start.  Later rows have no part in it.
    """

    def sold(start: dt.date, name: str) -> dict[str, Column]:
        in_week = F.col("invoice_date").between(F.lit(start), F.lit(start + dt.timedelta(days=6)))
        return {name: exact_sum(F.when(in_week, F.col("quantity")))}

    origins = [as_of - dt.timedelta(days=7 * w) for w in range(1, weeks + 1)]
    beside = lambda o: sold(o, "actual") | sold(o - dt.timedelta(days=7), "baseline")
    levels = demand_levels(daily_quantities(invoices), origins, beside=beside)
    return levels.select(
        "origin",
        *K,
        F.coalesce("actual", F.lit(0.0)).alias("actual"),
        F.coalesce("baseline", F.lit(0.0)).alias("baseline"),
        F.greatest(F.lit(0.0), 7.0 * F.col("level")).alias("forecast"),
    )


def movement_features(
    on_hand: DataFrame, rates: DataFrame, last_sale: DataFrame, last_receipt: DataFrame, as_of: dt.date
) -> DataFrame:
    """Per key: 60 and 180-day rates, days of cover (NULL without sales to
    cover) and days since the last sale and receipt (NULL for never)."""
    rows = (
        on_hand.join(rates, K, "left")
        .join(last_sale, K, "left")
        .join(last_receipt, K, "left")
    )
    rate60 = F.coalesce("avg_day_60", F.lit(0.0))
    cover = F.when(rate60 > 0, F.greatest(F.lit(0.0), F.col("physical_stock") / rate60))

    def since(c: str):
        return calendar_days(c, F.lit(as_of)).cast("double")

    return rows.select(
        *K,
        rate60.alias("rate_60"),
        F.coalesce("avg_day_180", F.lit(0.0)).alias("rate_180"),
        cover.alias("days_of_cover"),
        since("last_so_date").alias("days_since_last_sale"),
        since("last_po_date").alias("days_since_last_receipt"),
    )


_DAYS = ("days_of_cover", "days_since_last_sale", "days_since_last_receipt")
MOVEMENT_CLASSES = ("fast", "steady", "slow", "dormant")


def slow_mover_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster keys by movement with k-means and name the clusters.

    Rates, cover and recency enter as ``log1p`` of their positive part, and a
    sale, receipt or cover that never was as a feature of its own; all are
    standardised.  Clusters are named by their mean 60-day
    rate, fastest first (``fast``, ``steady``, ``slow``, ``dormant`` for
    four clusters).
    """
    prepared = features.select(
        "*",
        F.log1p(F.greatest(F.lit(0.0), "rate_60")).alias("_r60"),
        F.log1p(F.greatest(F.lit(0.0), "rate_180")).alias("_r180"),
        *[F.log1p(F.greatest(F.lit(0.0), F.coalesce(c, F.lit(0.0)))).alias(f"_{c}") for c in _DAYS],
        *[F.col(c).isNull().cast("double").alias(f"_never_{c}") for c in _DAYS],
    )
    inputs = ["_r60", "_r180", *[f"_{c}" for c in _DAYS], *[f"_never_{c}" for c in _DAYS]]
    vectors = VectorAssembler(inputCols=inputs, outputCol="_raw").transform(prepared)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vectors)
    scaled = scaler.transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)
    rates = {r["cluster"]: r["rate"] for r in assigned.groupBy("cluster").agg(F.avg("rate_60").alias("rate")).collect()}
    centres = sorted(range(k), key=lambda i: -rates.get(i, float("-inf")))
    names = [MOVEMENT_CLASSES[j] if k == len(MOVEMENT_CLASSES) else f"class_{j + 1}" for j in range(k)]
    label = F.lit(None).cast("string")
    for rank, cluster in enumerate(centres):
        label = F.when(F.col("cluster") == cluster, F.lit(names[rank])).otherwise(label)
    return assigned.select(
        *K, "rate_60", "rate_180", "days_of_cover", "days_since_last_sale", "days_since_last_receipt",
        F.col("cluster").cast("int").alias("cluster"), label.alias("movement_class"),
    )


__all__ = ["demand_forecast", "demand_forecast_backtest", "movement_features", "slow_mover_clusters"]
