"""Small tables sampled from a few edge-case values, so nulls, ties and duplicates often co-occur.

All names and addresses are synthetic, and the malformed documents are intentional.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tests.support import (
    make_film,
    film_url,
    make_page,
    page_url,
    make_response,
    make_ship,
)

SHIPS = [
    "Heron",
    "heron",
    "Heron ",
    "Zo\u00eb",
    "Zoe\u0308",
    "🚀" * 18,
    "",
    "Gull",
    "Idle",
    "Wren",
]
POSTERS = [
    *SHIPS,
    *["Heron"] * 6,
    None,
    "Moon",
    "Herons",
    "Gul",
    "  WREN ",
    "Heran",
    "Tern!",
]
TITLES = [
    "Tide",
    "Tide",
    "Tide",
    "tide",
    "Salt",
    "Old Salt",
    "Ｚ",
    "😀",
    "",
    "T" * 200 + "  ",
]
CUSTOMERS = [None, -7, 0, 2**63 - 1, *[1] * 5, *range(2, 12)]
PRICES = [None, *map(Decimal, ["0.00", "-2.50", "2.90", "2.90", "10.01", "99999.99"])]
REPS = [None, "", "ann@shop.test", "Ｚ", "😀", " Kim@Mail.test ", "r" * 17 + " "]
PROMOS = [None, None, "", "tv", "tv ", "RADIO", "a@b"]
EMAILS = ["kim@mail.test", " ", "A@B", "É@mail.test"]
DAYS = [
    None,
    date(2022, 1, 31),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 7, 1),
]
RELEASES = [
    None,
    date(1959, 12, 31),
    date(1977, 5, 4),
    date(1977, 4, 5),
    date(2000, 1, 1),
]
DATE_STRINGS = [None, "1959-12-31", "1977-05-04", "2000-01-01", "2024-11-02"]
INVALID_DATE_STRINGS = [
    "",
    "1977",
    "1977-5-4",
    "2023-02-29",
    "0000-01-01",
    "1977-05-04\n",
    "١٩٧٧-05-04",
]
INTEGER_EDGE_CASES = [
    "+1",
    " 1",
    "1.0",
    "",
    "٣",
    "2147483648",
    "9223372036854775808",
    "1\n",
]
PRICE_EDGE_CASES = ["1e2", ".5", "5.", "", "NaN", "9999999999999999.995", "1" * 50]
MALFORMED_BODIES = [
    "",
    "[]",
    "null",
    "<html>",
    "{}",
    '{"title": "Ti',
    "{'next': null, 'results': []}",
]


def _make_ship_pages():
    missing_films = {"name": "Tern"}
    null_films = {"name": "Auk", "films": None}
    return [
        make_page(
            1,
            3,
            make_ship("Heron", 1, 2, 2, 3),
            make_ship("heron", 4),
            make_ship(None, 1, 20),
            missing_films,
        ),
        make_page(
            3,
            4,
            make_ship("Heron", 5),
            make_ship("Zo\u00eb", 5, 6),
            make_ship("Idle"),
            null_films,
        ),
        make_page(4, None),
        make_response(page_url(5), {"error": "gone"}, 404),
        make_page(
            1,
            2,
            make_ship("🚀" * 18, 7),
            make_ship("", 8),
            make_ship("Unsold", 9, 21, 22, 23, 24),
            series=2,
        ),
        make_page(2, 1, {"name": "Gull", "films": [None, film_url(3)]}, series=2),
        make_page(7, 7, make_ship("Wren", 6, 8), series=3),
    ]


def _make_film_docs():
    return [
        make_film(1, "Tide", "1977-05-04"),
        make_film(2, "Tide", "1959-12-31"),
        make_film(3, "Salt", None),
        make_film(4, "tide", "2000-01-01"),
        make_film(5, "Ｚ", "1977-04-05"),
        make_film(6, "Salt", "1977-05-04"),
        make_film(7, "T" * 200 + "  ", None),
        make_film(8, "", "2000-01-01"),
        make_film(9, "Tide", "2020-02-02"),
        make_film(10, "Ｚ", "1977-05-04"),
        make_film(21, "T" * 201, None),
        make_film(22, 1984, "1984-01-01"),
        make_film(23, "Fog", "1977-02-30"),
    ]


def _make_fetch_log(rng):
    responses = [
        *_make_ship_pages(),
        *_make_film_docs(),
        make_page(1, 9, make_ship("Heron", 1, 30), {"name": "Gull"}),
        make_page(3, None, make_ship("Wren", 6), make_ship("heron", 4)),
        *[
            make_film(1, "Tide", None),
            make_film(1, "Ebb", None),
            make_film(1, "Tide", "1977-05-04"),
        ]
        * 4,
        *[
            make_film(6, "Old Salt", None),
            make_film(4, "😀", None),
            make_film(5, "😀", None),
        ]
        * 2,
    ]
    faults = [{"status": None, "body": None}, {"status": 204}, {"body": None}]
    faults += [{"body": body} for body in MALFORMED_BODIES]
    start = datetime(2024, 3, 30, 23, 30, tzinfo=timezone.utc)
    return [
        {
            "fetch_id": fetch_id,
            "fetched_at": start + timedelta(minutes=15 * rng.randrange(12)),
            **rng.choice(responses),
            **(rng.choice(faults) if rng.random() < 0.3 else {}),
        }
        for fetch_id in range(150)
    ]


def _make_sale_entries(rng):
    def sample_value(valid_values, edge_cases):
        return rng.choice(valid_values if rng.random() < 0.88 else edge_cases)

    start = datetime(2024, 11, 1, 23, 59, 59, 999999, tzinfo=timezone.utc)
    return [
        {
            "entry_id": entry_id,
            "received_at": start + timedelta(hours=rng.randrange(0, 100, 4)),
            "poster_content": sample_value(POSTERS, ["p" * 19, " " + "p" * 18]),
            "quantity": sample_value(
                [None, "-2147483648", "0" * 30 + "7", "-0"], INTEGER_EDGE_CASES
            ),
            "price": sample_value(
                [None, "2.905", "-2.905", "3", "9999999999999999.994"], PRICE_EDGE_CASES
            ),
            "email": sample_value(EMAILS, [None, "e" * 27]),
            "sales_rep": sample_value(REPS, ["r" * 17 + "\t"]),
            "promo_code": sample_value(PROMOS, ["coupon"]),
            "sale_date": sample_value(DATE_STRINGS, INVALID_DATE_STRINGS),
            "cust_id": sample_value(
                [None, "1", "-9223372036854775808"], INTEGER_EDGE_CASES
            ),
        }
        for entry_id in range(300)
    ]


def make_edge_case_tables(seed):
    """Generate all tables. The current crawl passes load validation; the logged crawl fails it."""
    rng = random.Random(seed)

    def sample_rows(count, **pools):
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def with_duplicates(rows):
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        )
        return rng.sample(rows, len(rows))

    sale_pools = {
        "price": PRICES,
        "sales_rep": REPS,
        "promo_code": PROMOS,
        "cust_id": CUSTOMERS,
    }
    source_pools = {
        "poster_content": POSTERS,
        "quantity": [None, 1],
        "email": EMAILS,
        "sale_date": DAYS,
    }
    warehouse_pools = {
        **sale_pools,
        "date_filmed": RELEASES,
        "poster_content": POSTERS,
        "load_date": [*DAYS, date(2025, 1, 13)],
        "source_timestamp": DAYS,
    }
    staging_pools = {
        **sale_pools,
        "film_url": [None, film_url(1), film_url(2)],
        "ship_names": POSTERS,
        "release_date": DATE_STRINGS,
        "film_name": [*TITLES, "New"],
        "source_timestamp": DAYS,
        "staged_on": [date(2025, 1, 2), date(2025, 1, 3), date(2025, 1, 5)],
    }
    invalid_batch_pools = {
        **staging_pools,
        "staged_on": [date(2025, 1, 3), date(2025, 1, 4)],
    }
    return {
        "ship_pages": _make_ship_pages(),
        "film_docs": _make_film_docs(),
        "fetch_log": with_duplicates(_make_fetch_log(rng)),
        "sale_entries": with_duplicates(_make_sale_entries(rng)),
        "poster_sales": with_duplicates(sample_rows(300, **source_pools, **sale_pools)),
        "film_sales": with_duplicates(
            sample_rows(160, film_name=TITLES, **warehouse_pools)
        ),
        "staged_sales": with_duplicates(
            sample_rows(220, **staging_pools)
            + sample_rows(8, **{**invalid_batch_pools, "film_name": [None, "T" * 201]})
            + sample_rows(
                12, **{**invalid_batch_pools, "release_date": INVALID_DATE_STRINGS}
            )
            + sample_rows(
                6,
                **{
                    **invalid_batch_pools,
                    "promo_code": ["coupon"],
                    "release_date": ["2030-01-01"],
                },
            )
        ),
        "film_dim": [
            {
                **sample_rows(1, **warehouse_pools)[0],
                "film_name": title,
                "date_filmed": release_date,
            }
            for title, release_date in [
                ("Tide", date(1977, 4, 5)),
                ("Ｚ", date(1977, 4, 5)),
                ("Salt", None),
                ("tide", date(2000, 1, 1)),
                ("Gone", date(1959, 12, 31)),
            ]
        ],
        "buyer_profiles": [
            {
                "cust_id": cust_id,
                "birth_year": rng.choice(
                    [None, 1900, 1901, 1970, 1970, 1985, 1999, 2004]
                ),
                "segment": rng.choice([None, "", "fan", "fan", "Fan"]),
                "household_size": rng.choice([None, 0, 1, 2, 3, 5]),
                "income": rng.choice([None, -1, 20_000, 35_000, 90_000, 2**31 - 1]),
            }
            for cust_id in [-7, 0, 2**63 - 1, *range(1, 11), 99]
        ],
    }
