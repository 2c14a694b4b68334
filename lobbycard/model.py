"""Schemas, keys and column widths for the shop's tables."""

from datetime import date

from pyspark.sql.types import DecimalType, StructField, StructType

from lobbycard.schemas import DATE, TIMESTAMP, INT, LONG, STRING, build_schema

# Business date used when the caller provides none. It is fixed so that reruns are reproducible;
# the CLI passes today's date.
DEFAULT_LOAD_DATE = date(2025, 1, 15)

PRICE = DecimalType(18, 2)
PRICE_TOTAL = DecimalType(28, 2)

SALES_SCHEMA = build_schema(
    poster_content=STRING,
    quantity=INT,
    price=PRICE,
    email=STRING,
    sales_rep=STRING,
    promo_code=STRING,
    sale_date=DATE,
    cust_id=LONG,
)
WAREHOUSE_SCHEMA = build_schema(
    film_name=STRING,
    date_filmed=DATE,
    poster_content=STRING,
    price=PRICE,
    sales_rep=STRING,
    promo_code=STRING,
    load_date=DATE,
    cust_id=LONG,
    source_timestamp=DATE,
)
STAGE_SCHEMA = build_schema(
    film_url=STRING,
    ship_names=STRING,
    release_date=STRING,
    film_name=STRING,
    price=PRICE,
    sales_rep=STRING,
    promo_code=STRING,
    cust_id=LONG,
    source_timestamp=DATE,
)
RESPONSE_SCHEMA = build_schema(url=STRING, status=INT, body=STRING)

# Tables in a data directory, each stored as NAME.parquet.
TABLE_SCHEMAS = {
    "poster_sales": SALES_SCHEMA,
    "sale_entries": build_schema(
        entry_id=LONG,
        received_at=TIMESTAMP,
        **dict.fromkeys(SALES_SCHEMA.names, STRING)
    ),
    "ship_pages": RESPONSE_SCHEMA,
    "film_docs": RESPONSE_SCHEMA,
    "fetch_log": build_schema(
        fetch_id=LONG, fetched_at=TIMESTAMP, url=STRING, status=INT, body=STRING
    ),
    "staged_sales": StructType([*STAGE_SCHEMA, StructField("staged_on", DATE)]),
    "film_sales": WAREHOUSE_SCHEMA,
    "film_dim": WAREHOUSE_SCHEMA,
    "buyer_profiles": build_schema(
        cust_id=LONG, birth_year=INT, segment=STRING, household_size=INT, income=INT
    ),
}

# Declared column widths, in code points. Trailing spaces do not count.
COLUMN_WIDTHS = {
    "film_name": 200,
    "poster_content": 18,
    "ship_names": 18,
    "email": 26,
    "sales_rep": 17,
    "promo_code": 5,
}

# A purchase is keyed by poster and customer. The warehouse has one row per purchase and film.
PURCHASE_KEY = ("poster_content", "cust_id")
WAREHOUSE_KEY = ("film_name", *PURCHASE_KEY)

# Sales with the same key are deduplicated by keeping the greatest by SALE_ORDER_COLUMNS.
SALE_VALUE_COLUMNS = ("price", "sales_rep", "promo_code")
SALE_ORDER_COLUMNS = ("source_timestamp", *SALE_VALUE_COLUMNS)

# Sentinel value for profiles with an unknown birth year.
UNKNOWN_BIRTH_YEAR = 1900

# Tables that several jobs share within a store.
SOURCE = "source"
WAREHOUSE = "warehouse"
DIMENSION = "film_dim"
STAGING = "staging"
REJECTS = "rejects"

# Append-only quarantine tables, one per input type.
QUARANTINED_FEED = "quarantined_staged_sales"
QUARANTINED_ENTRIES = "quarantined_entries"
QUARANTINED_PAGES = "quarantined_pages"
QUARANTINED_FILMS = "quarantined_film_responses"
