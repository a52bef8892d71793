"""Global numbering and running totals without a single-partition sort.

A window with ``ORDER BY`` and no ``PARTITION BY`` makes Spark move every
row into one task.  These helpers instead range-partition and sort on the
full order, tag each row with its partition and position, checkpoint the
tagged rows so both passes see the same placement, and derive each
partition's offset from one summary row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import sort_keys

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in the low 33 bits


def _require_checkpoint_dir(df: DataFrame) -> None:
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("global ordering needs a checkpoint directory (spark.checkpoint.dir)")


def _tagged(df: DataFrame, order: list) -> DataFrame:
    _require_checkpoint_dir(df)
    keys = [c if not isinstance(c, str) else F.col(c).asc_nulls_last() for c in order]
    rid = F.monotonically_increasing_id()
    tagged = df.orderBy(*keys).withColumn("_rid", rid).checkpoint(eager=True)
    return tagged.withColumn("_part", F.shiftright("_rid", _POSITION_BITS))


def number_rows(df: DataFrame, order: list, out: str = "row_number") -> DataFrame:
    """Add ``out`` = 1..n in ascending ``order`` (column names sort
    ascending with NULLs last; Column expressions are used as given)."""
    tagged = _tagged(df, order)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per sort partition: this window and the broadcast are tiny.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + position + 1).cast("long"))
        .drop("_part", "_rid", "_offset")
    )


def rank_with_running_sum(
    df: DataFrame, order: list, value: str, rank: str = "rank", running: str = "running", total: str = "total"
) -> DataFrame:
    """Add a global rank 1..n in ``order``, the running sum of ``value`` up
    to and including each row, and the grand total of ``value``.  Exact
    when ``value`` is a decimal."""
    tagged = _tagged(df, order)
    summary = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_s").over(before).alias("_sum_before"),
        F.sum("_s").over(Window.partitionBy()).alias(total),
    )
    within = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    position = F.col("_rid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(rank, (F.col("_offset") + position + 1).cast("long"))
        .withColumn(
            running,
            F.sum(value).over(within)
            + F.coalesce(F.col("_sum_before"), F.lit(0).cast(df.schema[value].dataType)),
        )
        .drop("_part", "_rid", "_offset", "_sum_before")
    )


def running_sum_by_key(df: DataFrame, keys: list[str], order: list, value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows of the same ``keys``
    up to and including each row in ``order``.

    Unlike a window partitioned by ``keys``, a key holding most of the rows
    does not land in one task: rows are range-partitioned and sorted on
    ``keys`` then ``order``, so a large key spans many sort partitions.  Each
    partition sums its rows per key, each key's sums from earlier partitions
    give its offset (one row per key and partition it spans), and within a
    partition the running sum is taken per key.  ``keys`` may be NULL;
    NULL keys form one group.  Exact when ``value`` is a decimal.
    """
    tagged = _tagged(df, [*keys, *order])
    sums = tagged.groupBy("_part", *keys).agg(F.sum(value).alias("_s"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(df.schema[value].dataType)
    offsets = sums.select(
        F.col("_part").alias("_o_part"),
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_s").over(earlier), zero).alias("_offset"),
    )
    same = F.col("_part") == F.col("_o_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    within = Window.partitionBy("_part", *keys).orderBy("_rid").rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.join(offsets, same)
        .withColumn(out, F.col("_offset") + F.sum(value).over(within))
        .drop("_part", "_rid", "_offset", "_o_part", *[f"_o_{k}" for k in keys])
    )


__all__ = ["number_rows", "rank_with_running_sum", "running_sum_by_key", "sort_keys"]
