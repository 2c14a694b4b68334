"""Test the main load with one sale of a ship in three films. Names and emails are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from lobbycard.jobs import JOBS
from lobbycard.model import WAREHOUSE_SCHEMA
from lobbycard.plans.summaries import summarize_sales
from lobbycard.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_film,
    film_url,
    make_page,
    page_url,
    make_response,
    to_sorted_rows,
    make_ship,
    write_data_dir,
)

SOLD = date(2021, 3, 1)
LOADED = date(2021, 3, 2)
TODAY = date(2021, 3, 3)
RELEASES = {
    "Tide": date(1971, 5, 20),
    "Salt": date(1981, 6, 21),
    "Fog": date(1991, 7, 22),
}
PURCHASE = {
    "poster_content": "Heron",
    "price": Decimal("2.90"),
    "sales_rep": "rep@shop.test",
    "promo_code": "tv",
    "cust_id": 1,
}
SALE = {**PURCHASE, "quantity": 7, "email": "kim@mail.test", "sale_date": SOLD}
PAGES = [
    make_page(1, 2, make_ship("Unsold", 9)),
    make_page(2, None, make_ship("Heron", 0, 1, 2), make_ship("Idle")),
]
FILMS = [
    make_film(film_id, title, str(release_date))
    for film_id, (title, release_date) in enumerate(RELEASES.items())
]


def make_warehouse_rows(**overrides):
    sale = {**PURCHASE, "load_date": LOADED, "source_timestamp": SOLD}
    return [
        {"film_name": title, "date_filmed": release_date, **sale, **overrides}
        for title, release_date in RELEASES.items()
    ]


def assert_warehouse_rows(actual, expected):
    assert_same_rows(
        actual, [[row.get(name) for name in WAREHOUSE_SCHEMA.names] for row in expected]
    )


@pytest.fixture
def shop(tmp_path):
    dir_counter = count()

    def make_data_dir(**tables):
        default_tables = {
            "poster_sales": [SALE],
            "ship_pages": PAGES,
            "film_docs": FILMS,
        }
        tables = {**default_tables, "film_sales": make_warehouse_rows(), **tables}
        return write_data_dir(tmp_path / f"data{next(dir_counter)}", **tables)

    return make_data_dir


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def test_summary_counts_price_once_unless_grouped_by_film(spark, shop):
    warehouse_df = read_table(spark, shop(), "film_sales")
    price = PURCHASE["price"]
    assert to_sorted_rows(summarize_sales(warehouse_df, [])) == [(1, 1, price)]
    assert to_sorted_rows(summarize_sales(warehouse_df, ["promo_code"])) == [
        ("tv", 1, 1, price)
    ]
    by_release_df = summarize_sales(warehouse_df, ["date_filmed"])
    assert to_sorted_rows(by_release_df) == [
        (release_date, 1, 1, price) for release_date in RELEASES.values()
    ]


EARLIER = date(2020, 1, 1)
CHANGE_CASES = {
    "new customer": (
        {"poster_sales": [SALE, {**SALE, "cust_id": 2}]},
        make_warehouse_rows() + make_warehouse_rows(cust_id=2, load_date=TODAY),
    ),
    "older version overwrites, with its nulls": (
        {"poster_sales": [{**SALE, "sale_date": EARLIER, "promo_code": None}]},
        make_warehouse_rows(source_timestamp=EARLIER, promo_code=None, load_date=TODAY),
    ),
    "change under the same version is ignored, and a guest is blocked": (
        {
            "poster_sales": [
                {**SALE, **overrides} for overrides in ({"price": 9}, {"cust_id": None})
            ]
        },
        make_warehouse_rows(),
    ),
    "missing version and missing release date change nothing": (
        {
            "poster_sales": [{**SALE, "sale_date": None}],
            "film_sales": make_warehouse_rows(date_filmed=None),
        },
        make_warehouse_rows(date_filmed=None),
    ),
    "stored guest blocks every customer": (
        {"film_sales": make_warehouse_rows(cust_id=None)},
        make_warehouse_rows(cust_id=None),
    ),
    "corrected date reaches sales that the source has lost": (
        {
            "film_sales": make_warehouse_rows()
            + make_warehouse_rows(cust_id=5, date_filmed=EARLIER)
        },
        make_warehouse_rows() + make_warehouse_rows(cust_id=5, load_date=TODAY),
    ),
    "retitled film is added beside the old one": (
        {"film_docs": [make_film(0, "Ebb", str(RELEASES["Tide"])), *FILMS[1:]]},
        make_warehouse_rows()
        + make_warehouse_rows(film_name="Ebb", load_date=TODAY)[:1],
    ),
}


REJECTED_LOAD_CASES = {
    "missing page": (
        {"ship_pages": [make_page(1, 2, make_ship("Heron", 0))]},
        page_url(2),
        "not_fetched",
    ),
    "page without a next key": (
        {"ship_pages": [*PAGES, make_response(page_url(1, series=2), {"results": []})]},
        page_url(1, series=2),
        "unusable",
    ),
    "failed film": (
        {"film_docs": [{**FILMS[0], "status": 500}, *FILMS[1:]]},
        film_url(0),
        "unusable",
    ),
    "sold ship without a film list": (
        {"ship_pages": [*PAGES, make_page(7, None, {"name": "Heron"})]},
        page_url(7),
        "no_film_list",
    ),
    "no ship sold": (
        {"poster_sales": [{**SALE, "poster_content": "heron"}]},
        None,
        "no_films",
    ),
    "overwide text in a sale that would not be kept": (
        {
            "poster_sales": [
                SALE,
                {**SALE, "sale_date": EARLIER, "promo_code": "coupon"},
            ]
        },
        "Heron",
        "too_wide",
    ),
}


@pytest.mark.parametrize(
    "name",
    [
        "retitle_warehouse_films",
        "scrub_leaked_emails",
    ],
)
def test_job_is_idempotent_across_load_dates(spark, awkward_dir, root, name):
    first_run_df = JOBS[name](spark, awkward_dir, root, LOADED)
    assert not first_run_df.filter(first_run_df.load_date == LOADED).isEmpty()
    assert_same_rows(JOBS[name](spark, awkward_dir, root, TODAY), first_run_df)
