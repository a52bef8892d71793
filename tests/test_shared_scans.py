"""The report's combined aggregations return exactly what the separate
operators return."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfwise.functions import K
from shelfwise.operators import recency, stock
from shelfwise.sources.readers import Sources
from tests.conftest import data_dir, rows_of_spark


def bag(df) -> Counter:
    return Counter(rows_of_spark(df))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def src(request, spark):
    return Sources.read(spark, data_dir(request.param))


@pytest.mark.parametrize("internal_only", [False, True])
def test_quant_positions_equal_separate_sums(src, internal_only):
    located = stock.located_quants(src.stock_quants, src.erp_locations, src.erp_products, src.erp_branches)
    both = stock.quant_positions(located, internal_only)
    transit = both.where("transit_quants > 0").select(*K, "transit_quantity")
    staging = both.where("staging_quants > 0").select(*K, "staging_quantity")
    assert bag(transit) == bag(stock.in_transit_stock(located))
    assert bag(staging) == bag(stock.staging_stock(located, internal_only))


def test_latest_move_dates_equal_separate_lookups(src):
    args = (src.stock_moves, src.erp_products, src.erp_locations, src.erp_branches)
    both = recency.latest_move_dates(*args)
    receipts = both.where("received").select(*K, "move_receipt")
    issues = both.where("issued").select(*K, "move_issue")
    assert bag(receipts) == bag(recency.last_move_receipt(*args))
    assert bag(issues) == bag(recency.last_move_issue(*args))
