"""Joins whose smaller side has no known size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_side(rows: DataFrame, most: int = 100_000, size: Column | None = None) -> DataFrame:
    """``rows`` stored and counted, to be joined to a larger table: broadcast if
    there are at most ``most`` of them, which should have few bytes each, else
    left to a shuffle join, whose hot keys adaptive execution can split because
    stored rows are shuffled for that join alone.  Rows that hold arrays count as
    often as ``size`` says."""
    stored = rows.checkpoint()
    total = stored.count() if size is None else stored.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(stored) if total <= most else stored


def with_marked_keys(rows: DataFrame, key: str, wanted: DataFrame, slots: int = 1 << 27) -> DataFrame:
    """The ``rows`` whose ``key`` may occur among the wanted keys, told by a bitmap
    of fixed size (16 MB) that every task gets.  Almost no others are left, unless
    the wanted keys fill much of the bitmap, so a join that follows shuffles little
    more than it returns."""
    number = (F.pmod(F.xxhash64(key), F.lit(slots)) + 1).alias("number")
    bucket, bit = F.bitmap_bucket_number("number"), F.bitmap_bit_position("number")
    bitmaps = wanted.select(number).groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.substring("bitmap", (F.expr("position div 8") + 1).cast("int"), F.lit(1))
    marked = F.bit_get(F.conv(F.hex(byte), 16, 10).cast("int"), (F.col("position") % 8).cast("int")) == 1
    placed = rows.select("*", number).select(*rows.columns, bucket.alias("bucket"), bit.alias("position"))
    return placed.join(F.broadcast(bitmaps), "bucket").where(marked).select(*rows.columns)
