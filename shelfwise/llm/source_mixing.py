"""Mixing of document sources to target weights by Poisson replication.

Every source gets a mean repetition rate: its target share of the mixture over
its share of the corpus, both in characters.  Each document draws its number of
copies from a Poisson distribution of that mean, by inverting the distribution
at a uniform number hashed from the document, and the copies are shuffled over
the whole output.  The draw depends on the document and the seed alone, so a
task that runs again draws the same copies.

Defined results: NULL is a source like any other; NULL text counts as empty; a
source without a weight of its own gets ``default_weight``; rows that repeat a
doc_id and text draw alike; extra columns are kept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sources up to this many travel to every executor as a table of a few bytes
#: each; more are joined by shuffle.
_BROADCAST_SOURCES = 10_000


def repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    default_weight: float | None = None,
    smoothing: float = 0.7,
    epochs: float = 1.0,
) -> DataFrame:
    """The mean number of copies per source: columns source and rate.

    ``weights`` are relative target shares by source.  Sources without one get
    ``default_weight`` or, if that is None, their size to the power of
    ``smoothing``, which lifts small sources.  ``epochs`` is the size of the
    mixture over that of the corpus."""
    # One more than its characters, so that empty documents have a size too.
    size = (F.length(F.coalesce("text", F.lit(""))) + 1).cast("double")
    sizes = documents.groupBy("source").agg(F.sum(size).alias("size")).checkpoint()
    weight = F.lit(default_weight) if default_weight is not None else F.pow("size", F.lit(smoothing))
    for source, own in (weights or {}).items():
        weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(own))).otherwise(weight)
    weighted = sizes.withColumn("weight", weight.cast("double"))
    # One row: the sums over all sources.
    totals = weighted.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    share = F.col("weight") / F.when(F.col("all_weight") > 0, F.col("all_weight"))
    return weighted.join(F.broadcast(totals)).select(
        "source", F.coalesce(epochs * share * F.col("all_size") / F.col("size"), F.lit(0.0)).alias("rate")
    )


def poisson_count(rate: Column, uniform: Column) -> Column:
    """Invert the Poisson distribution of mean ``rate`` at ``uniform``.

    The probabilities follow from one another, from the first count listed to
    the last; outside of twelve deviations around the mean no double sees any.
    Up to a mean of 500 the list starts at zero copies, beyond it at a count
    whose probability Stirling's series gives to all digits."""
    first = F.when(rate > 500, F.floor(rate - 12 * F.sqrt(rate))).otherwise(0).cast("int")
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    log_factorial = first * F.log(first) - first + F.log(2 * math.pi * first) / 2 + 1 / (12 * first)
    p = F.exp(F.when(first > 0, first * F.log(rate) - rate - log_factorial).otherwise(-rate))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * rate / k
        n = state["n"] + (state["below"] <= uniform).cast("int")
        return F.struct(p.alias("p"), (state["below"] + p).alias("below"), n.alias("n"))

    start = F.struct(p.alias("p"), p.alias("below"), first.alias("n"))
    return F.aggregate(F.sequence(first + 1, last), start, add, lambda state: state["n"])


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 17) -> DataFrame:
    """Repeat each document by its drawn count and shuffle the copies globally.

    ``rates`` has one row per source, as ``repetition_rates`` returns it.  The
    columns are those of ``documents``."""
    if rates.limit(_BROADCAST_SOURCES + 1).count() <= _BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    drawn_from = F.xxhash64(F.lit(seed), "row.doc_id", "row.text")
    # The upper 53 bits, which a double holds exactly.
    uniform = F.shiftrightunsigned(drawn_from, 11) / F.lit(float(1 << 53))
    rows = documents.select(F.struct("*").alias("row"))
    counted = rows.join(rates, F.col("row.source").eqNullSafe(F.col("source"))).withColumn(
        "copies", poisson_count(F.col("rate"), uniform)
    )
    copies = counted.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "row.doc_id", "row.text", "copy")
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").select("row.*")
