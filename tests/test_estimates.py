"""Test that the approximate reports stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lobbycard.operators.sketches import find_heavy_hitters
from lobbycard.plans.summaries import approx_price_quantiles, frequent_posters
from lobbycard.streaming.sales_sql import SHIP_SALES_SQL
from tests.support import (
    make_page,
    read_dicts,
    to_sorted_rows,
    run_sql,
    make_ship,
    write_data_dir,
)


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_prices_within_one_percent_rank_error(spark, folder):
    prices_by_poster = defaultdict(list)
    for sale in run_sql(folder, SHIP_SALES_SQL).to_pylist():
        if sale["price"] is not None:
            prices_by_poster[sale["poster_content"]].append(sale["price"])
    estimates = to_sorted_rows(approx_price_quantiles(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        (name, len(prices_by_poster[name])) for name in prices_by_poster
    )
    for name, count, *quantiles in estimates:
        for probability, price in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert (
                price in sorted(prices_by_poster[name])[max(min_rank, 1) - 1 : max_rank]
            )


def test_quantiles_preserve_decimal_precision_for_large_prices(spark, tmp_path):
    price = Decimal("9999999999999999.99")
    sales = [{"poster_content": "Heron", "price": price}]
    pages = [make_page(1, None, make_ship("Heron"))]
    data_dir = write_data_dir(tmp_path, poster_sales=sales, ship_pages=pages)
    assert to_sorted_rows(approx_price_quantiles(spark, data_dir)) == [
        ("Heron", 1, price, price, price)
    ]


def test_finds_all_frequent_posters_and_excludes_rare_ones(spark, folder):
    counts = Counter(
        sale["poster_content"] for sale in read_dicts(folder, "poster_sales")
    )
    del counts[None]
    total = counts.total()
    estimates = to_sorted_rows(frequent_posters(spark, folder))
    assert {name for name in counts if counts[name] >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for name, sale_rows, total_rows in estimates:
        assert counts[name] >= 0.004 * total and total_rows == total
        assert abs(sale_rows - counts[name]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    items_df = spark.range(200_000).selectExpr(
        "if(id % 200 = 0, -1, if(id % 251 = 1, -2, id)) AS item"
    )
    [(item, estimate, total)] = find_heavy_hitters(
        items_df, items_df.item, 0.0045
    ).collect()
    assert (item, total) == (-1, 200_000) and abs(estimate - 1000) <= 80
