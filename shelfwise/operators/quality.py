"""Data quality checks on the raw sources: rule violation counts,
duplicate and orphan references, and product codes that differ only in
case or surrounding spaces."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.lookups import SYSTEM_A, SYSTEM_B
from shelfwise.sources.readers import Sources


def _count(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def _counts_where(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """Several conditional counts over one scan, one output row per rule."""
    return _one_row_per_rule(df.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in rules.items()]), table, rules)


def _repeats_and_counts_where(df: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """``repeated_row``, the rows beyond the first of each group of equal rows, and
    conditional counts, all from the same groups and so from one scan."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    sums = {"repeated_row": F.col("_n") - 1} | {name: F.when(cond, F.col("_n")) for name, cond in rules.items()}
    return _one_row_per_rule(groups.agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in sums.items()]), table, sums)


def _one_row_per_rule(agg: DataFrame, table: str, rules: Iterable[str]) -> DataFrame:
    rules = list(rules)
    stack = ", ".join(f"'{name}', `{name}`" for name in rules)
    return agg.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)").select(
        F.lit(table).alias("table_name"), "rule", F.col("violations").cast("long")
    )


def repeated(df: DataFrame, columns: list[str], table: str, rule: str) -> DataFrame:
    """Rows beyond the first in each group of rows equal on ``columns``
    (NULL equal to NULL)."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations"
    )


def _ids(df: DataFrame, system: str, alias: str) -> DataFrame:
    return df.where(F.col("system") == system).select(F.col("id").alias(alias)).distinct()


def source_validation(src: Sources) -> DataFrame:
    """Violation counts per table and rule; every rule is always present."""
    inv, snap = src.invoices, src.stock_snapshots
    a_products = _ids(src.erp_products, SYSTEM_A, "product_id")
    a_locations = _ids(src.erp_locations, SYSTEM_A, "location_id")
    b_locations = _ids(src.erp_locations, SYSTEM_B, "_loc")
    moves = src.stock_moves.select("location_id", "location_dest_id")
    for end in moves.columns:
        known = b_locations.select(F.col("_loc").alias(end), F.lit(True).alias(f"{end}_known"))
        moves = moves.join(known, end, "left")
    unknown_end = F.col("location_id_known").isNull() | F.col("location_dest_id_known").isNull()
    parts = [
        _repeats_and_counts_where(
            inv,
            "invoices",
            {
                "null_product_code": F.col("product_code").isNull(),
                "null_branch_code": F.col("branch_code").isNull(),
                "null_invoice_date": F.col("invoice_date").isNull(),
            },
        ),
        _repeats_and_counts_where(
            snap,
            "stock_snapshots",
            {"null_branch": F.col("branch").isNull(), "negative_available": F.col("available_spot") < 0},
        ),
        _count(src.stock_quants.join(a_products, "product_id", "left_anti"), "stock_quants", "unknown_product"),
        _count(src.stock_quants.join(a_locations, "location_id", "left_anti"), "stock_quants", "unknown_location"),
        _counts_where(moves, "stock_moves", {"unknown_location": unknown_end}),
        repeated(src.open_po, ["product_code", "branch_code"], "open_po", "repeated_key"),
        repeated(src.product_master, ["default_code"], "product_master", "repeated_code"),
        _counts_where(src.product_master, "product_master", {"null_category": F.col("product_category").isNull()}),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_product_codes(erp_products: DataFrame) -> DataFrame:
    """Codes mapped from more than one product id within a system."""
    return (
        erp_products.where(F.col("default_code").isNotNull())
        .groupBy("system", "default_code")
        .agg(
            F.countDistinct("id").alias("ids"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("ids") > 1)
    )


# The columns of each source that refer to a lookup table, and that table.
REFERENCES = {
    "stock_quants": (SYSTEM_A, {"product_id": "erp_products", "location_id": "erp_locations"}),
    "purchase_lines": (SYSTEM_A, {"product_id": "erp_products", "branch_id": "erp_branches"}),
    "transfer_lines": (SYSTEM_A, {"product_id": "erp_products", "destination_branch_id": "erp_branches"}),
    "stock_moves": (SYSTEM_B, {"product_id": "erp_products", "location_id": "erp_locations", "location_dest_id": "erp_locations"}),
}


def orphan_references(src: Sources) -> DataFrame:
    """References to products, locations and branches missing from their
    system's lookup table, one row per checked column.

    Each source is scanned once and reduced to its distinct references before
    they are looked up."""
    found = []
    for table, (system, columns) in REFERENCES.items():
        refs = [F.struct(F.lit(c).alias("column_name"), F.lit(lookup).alias("lookup"), F.col(c).alias("id")) for c, lookup in columns.items()]
        rows = getattr(src, table).select(F.inline(F.array(*refs)))
        counted = rows.groupBy("column_name", "lookup", "id").agg(F.count(F.lit(1)).alias("_n"))
        found.append(counted.select(F.lit(table).alias("table_name"), F.lit(system).alias("system"), "*"))
    lookups = [
        getattr(src, name).select("system", F.lit(name).alias("lookup"), "id", F.lit(True).alias("known"))
        for name in ("erp_products", "erp_locations", "erp_branches")
    ]
    known = reduce(DataFrame.unionByName, lookups).distinct()
    checked = reduce(DataFrame.unionByName, found).join(known, ["system", "lookup", "id"], "left")
    orphan = F.col("known").isNull() & F.col("id").isNotNull()
    columns = [(table, column) for table, (_, columns) in REFERENCES.items() for column in columns]
    # Every column has its row, also when its source is empty.
    always = src.stock_quants.sparkSession.createDataFrame(columns, "table_name string, column_name string")
    counts = checked.select("table_name", "column_name", F.when(orphan, F.col("_n")).alias("_n")).unionByName(always, allowMissingColumns=True)
    return counts.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"), F.count("_n").alias("orphan_ids")
    )


def code_normalization_collisions(
    invoices: DataFrame, stock_snapshots: DataFrame, open_po: DataFrame, product_master: DataFrame
) -> DataFrame:
    """Normalised codes (trimmed, upper case) with two or more stored forms
    across the code-keyed sources.

    Each source is first reduced to its distinct codes with row counts, so
    the variant lists are built from one row per stored form.
    """

    def counted(df: DataFrame, column: str) -> DataFrame:
        return (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("code"))
            .agg(F.count(F.lit(1)).alias("_n"))
        )

    forms = (
        reduce(
            DataFrame.unionByName,
            [
                counted(invoices, "product_code"),
                counted(stock_snapshots, "product"),
                counted(open_po, "product_code"),
                counted(product_master, "default_code"),
            ],
        )
        .groupBy("code")
        .agg(F.sum("_n").alias("_n"))
    )
    normalized = F.upper(F.trim(F.col("code")))
    return (
        forms.groupBy(normalized.alias("normalized_code"))
        .agg(F.array_sort(F.collect_list("code")).alias("variants"), F.sum("_n").cast("long").alias("row_count"))
        .where(F.size("variants") >= 2)
    )


# The feeds each source must have, and the column that dates its rows.  Invoices
# arrive in one feed per source system; the other sources are one feed each.
FEEDS = {
    "invoices": ("invoice_date", ("legacy", "erp_a", "erp_b")),
    "stock_snapshots": ("refreshed_at", ("all",)),
    "purchase_lines": ("date_order", ("all",)),
    "pickings": ("date_done", ("all",)),
    "transfer_lines": ("write_date", ("all",)),
    "stock_moves": ("date", ("all",)),
}


def source_freshness(src: Sources, as_of: Column, max_days: int = 2) -> DataFrame:
    """How far each feed lags behind ``as_of``, and its rows with a later date
    or none.

    A feed that brought nothing still has its row, and is stale.  Later dates
    are counted apart, so that a wrong date never makes a feed look fresh.
    """
    dated, expected = [], []
    for table, (column, feeds) in FEEDS.items():
        feed = F.col("source_system") if table == "invoices" else F.lit(feeds[0])
        rows = getattr(src, table)
        dated.append(rows.select(F.lit(table).alias("table_name"), feed.alias("feed"), F.col(column).cast("date").alias("day"), F.lit(1).alias("rows")))
        expected += [(table, name, None, 0) for name in feeds]
    always = src.invoices.sparkSession.createDataFrame(expected, dated[0].schema)
    day = F.col("day")
    latest = F.max(F.when(day <= as_of, day))
    feeds = reduce(DataFrame.unionByName, [always, *dated]).groupBy("table_name", "feed").agg(
        latest.alias("latest_date"),
        F.count(F.when(day > as_of, 1)).alias("future_rows"),
        F.coalesce(F.sum(F.when(day.isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("undated_rows"),
    )
    behind = F.datediff(as_of, "latest_date")
    return feeds.select(
        "table_name", "feed", "latest_date", behind.alias("days_behind"),
        F.coalesce(behind > max_days, F.lit(True)).alias("is_stale"), "future_rows", "undated_rows",
    )
