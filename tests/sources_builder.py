"""Build small source tables for hand-computed cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.sources.readers import Sources
from shelfwise.sources.schemas import SCHEMAS, TABLE_SCHEMAS


def frame(spark, name: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[name]
    unknown = {k for r in rows for k in r} - set(schema.fieldNames())
    assert not unknown, unknown
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def qty(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def sources(spark, **tables: list[dict]) -> Sources:
    """All twelve sources, empty unless given."""
    return Sources.from_tables({name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS})
