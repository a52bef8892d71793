"""Global numbering and keyed running sums against plain Python."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions.ordering import running_sum_by_key


def test_running_sum_by_key_spans_partitions(spark):
    rng = random.Random(5)
    rows = []
    # Key "hot" holds most rows, so it spans several sort partitions; a NULL
    # key and repeated order values are included.
    for i in range(3000):
        key = "hot" if i % 10 < 7 else rng.choice(["a", "b", None])
        rows.append((key, rng.randint(0, 40), i, Decimal(rng.randint(-5, 20)).scaleb(-2)))
    df = spark.createDataFrame(rows, "k string, t int, id long, v decimal(18,4)").repartition(7)
    order = [F.col("t").desc(), F.col("id").desc()]
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = (
            df.orderBy(F.col("k").asc_nulls_last(), *order)
            .where(F.col("k") == "hot")
            .select(F.spark_partition_id().alias("p"))
            .distinct()
            .count()
        )
        assert spread > 1
        got = {r.id: r.run for r in running_sum_by_key(df, ["k"], order, "v", "run").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    expected = {}
    for key in {r[0] for r in rows}:
        total = Decimal(0)
        for _, _, id_, v in sorted((r for r in rows if r[0] == key), key=lambda r: (-r[1], -r[2])):
            total += v
            expected[id_] = total
    assert got == expected


def test_running_sum_by_key_keeps_every_column(spark):
    df = spark.createDataFrame([("x", 1, 2, Decimal("1.5"))], "k string, t int, id long, v decimal(18,4)")
    out = running_sum_by_key(df, ["k"], ["t"], "v", "run")
    assert out.columns == ["k", "t", "id", "v", "run"]
