"""Shared fragments of the reference SQL that defines each job's expected output.

The queries use the DuckDB dialect and run against one view per table in a data directory. They
favour readability over performance, and the tests compare the Spark jobs' output against them.
"""

from lobbycard.model import DEFAULT_LOAD_DATE

LOAD_DATE = f"DATE '{DEFAULT_LOAD_DATE}'"

SALE_PRECEDENCE_ORDER = (
    "source_timestamp DESC NULLS LAST, price DESC NULLS LAST,"
    " sales_rep DESC NULLS LAST, promo_code DESC NULLS LAST"
)


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a strict ``yyyy-MM-dd`` date, yielding null if invalid."""
    pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
    return (
        f"(CASE WHEN regexp_full_match({expr}, {pattern}) AND NOT starts_with({expr}, '0000')"
        f" THEN try_cast({expr} AS DATE) END)"
    )


def exceeds_width_sql(expr: str, width: int) -> str:
    """Build a predicate for whether ``expr`` is longer than ``width``, ignoring trailing spaces."""
    return f"coalesce(length(rtrim({expr}, ' ')) > {width}, false)"


def _parse_json_sql(responses: str) -> str:
    return f"(SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM {responses})"


_TRANSPORT_PROBLEMS = """
    WHEN status IS NULL THEN 'no_answer'
    WHEN status <> 200 THEN 'bad_status'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'"""


def build_page_ctes(responses: str, prefix: str = "") -> str:
    """Build page response CTEs: ``judged_pages``, valid ``pages``, ``entries`` and ``links``."""
    return f"""
{prefix}judged_pages AS MATERIALIZED (
    SELECT *, CASE {_TRANSPORT_PROBLEMS}
        WHEN NOT json_exists(doc, '$.next') OR NOT json_exists(doc, '$.results') THEN 'missing_key'
        WHEN json_type(doc, '$.results') <> 'ARRAY' THEN 'bad_value' END AS problem
    FROM {_parse_json_sql(responses)}
),
{prefix}pages AS (
    SELECT * EXCLUDE (body, doc), doc ->> '$.next' AS next_url, doc -> '$.results[*]' AS ships
    FROM {prefix}judged_pages WHERE problem IS NULL
),
{prefix}entries AS MATERIALIZED (
    SELECT * EXCLUDE (ship), ship ->> '$.name' AS ship_name,
           CASE WHEN json_type(ship, '$.films') = 'ARRAY' THEN ship ->> '$.films[*]' END AS films
    FROM (
        SELECT * EXCLUDE (ships), unnest(ships) AS ship, generate_subscripts(ships, 1) AS entry_no
        FROM {prefix}pages
    )
),
{prefix}links AS (
    FROM (SELECT * EXCLUDE (films), unnest(films) AS film_url FROM {prefix}entries)
    WHERE film_url IS NOT NULL
)"""


def build_film_ctes(responses: str, prefix: str = "") -> str:
    """Build film response CTEs: ``judged_films`` (validation results) and valid ``films``."""
    title = "(doc ->> '$.title')"
    release_date = "(doc ->> '$.release_date')"
    return f"""
{prefix}judged_films AS MATERIALIZED (
    SELECT *, CASE {_TRANSPORT_PROBLEMS}
        WHEN NOT json_exists(doc, '$.title') OR NOT json_exists(doc, '$.release_date')
            THEN 'missing_key'
        WHEN json_type(doc, '$.title') <> 'VARCHAR' OR {exceeds_width_sql(title, 200)}
            OR ({release_date} IS NOT NULL AND {parse_date_sql(release_date)} IS NULL) THEN 'bad_value'
        END AS problem
    FROM {_parse_json_sql(responses)}
),
{prefix}films AS (
    SELECT * EXCLUDE (url, status, body, doc, problem), url AS film_url, {title} AS film_name,
           {parse_date_sql(release_date)} AS release_date
    FROM {prefix}judged_films WHERE problem IS NULL
)"""


PAGES_CTES = build_page_ctes("ship_pages")
FILMS_CTES = build_film_ctes("film_docs")
LOGGED_PAGES_CTES = build_page_ctes(
    "(FROM fetch_log WHERE NOT contains(url, '/films/'))", "logged_"
)
LOGGED_FILMS_CTES = build_film_ctes(
    "(FROM fetch_log WHERE contains(url, '/films/'))", "logged_"
)

SALES_CTE = """
sales AS (
    SELECT DISTINCT poster_content, price, sales_rep, promo_code, cust_id,
           sale_date AS source_timestamp
    FROM poster_sales
)"""

IS_SHIP = "EXISTS (FROM entries WHERE ship_name = poster_content)"

# The final CTE, ``used``, has one row per sale and film, with warehouse column names.
ENRICHED_SALES_CTES = f"""{PAGES_CTES}, {FILMS_CTES}, {SALES_CTE},
ship_films AS (
    SELECT DISTINCT ship_name, film_url, film_name, release_date
    FROM links JOIN films USING (film_url)
),
used AS (
    SELECT sales.*, film_url, film_name, release_date AS date_filmed
    FROM sales JOIN ship_films ON poster_content = ship_name
)"""

# Defines ``used``: the valid staged rows, with warehouse column names.
VALID_FEED_CTE = f"""
used AS (
    SELECT *, ship_names AS poster_content, {parse_date_sql("release_date")} AS date_filmed
    FROM staged_sales
    WHERE film_name IS NOT NULL AND (release_date IS NULL OR date_filmed IS NOT NULL)
      AND NOT ({exceeds_width_sql("film_name", 200)} OR {exceeds_width_sql("ship_names", 18)}
               OR {exceeds_width_sql("sales_rep", 17)} OR {exceeds_width_sql("promo_code", 5)})
)"""


def wildcard_key_match_sql(warehouse: str, source: str) -> str:
    """Build a predicate for whether a source key is in the warehouse, with nulls as wildcards."""
    return f"""EXISTS (
        FROM {warehouse} held WHERE held.film_name = {source}.film_name
         AND coalesce(held.poster_content = {source}.poster_content, true)
         AND coalesce(held.cust_id = {source}.cust_id, true))"""


def build_merge_ctes(warehouse: str, source: str = "used") -> str:
    """Build the warehouse upsert CTEs: ``kept``, ``inserted``, ``compared`` and ``merged``."""
    return f"""
title_dates AS (SELECT film_name, max(date_filmed) AS title_date FROM {source} GROUP BY ALL),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY film_name, poster_content, cust_id) AS staged_rows
    FROM {source} JOIN title_dates USING (film_name)
    QUALIFY row_number() OVER (
        PARTITION BY film_name, poster_content, cust_id ORDER BY {SALE_PRECEDENCE_ORDER}) = 1
),
inserted AS (
    SELECT film_name, title_date AS date_filmed, poster_content, price, sales_rep, promo_code,
           {LOAD_DATE} AS load_date, cust_id, source_timestamp
    FROM kept WHERE NOT {wildcard_key_match_sql(warehouse, "kept")}
),
compared AS (
    SELECT w.*, kept AS new, title_dates.title_date,
           coalesce(w.source_timestamp <> kept.source_timestamp, false) AS overwritten,
           coalesce(w.date_filmed <> title_dates.title_date, false) AS redated
    FROM {warehouse} w
    LEFT JOIN kept USING (film_name, poster_content, cust_id)
    LEFT JOIN title_dates ON w.film_name = title_dates.film_name
),
merged AS (
    FROM inserted
    UNION ALL
    SELECT film_name, if(redated, title_date, date_filmed), poster_content,
           if(overwritten, new.price, price), if(overwritten, new.sales_rep, sales_rep),
           if(overwritten, new.promo_code, promo_code),
           if(overwritten OR redated, {LOAD_DATE}, load_date), cust_id,
           if(overwritten, new.source_timestamp, source_timestamp)
    FROM compared
)"""


# Requires a preceding ``titles`` CTE with one (film_name, title_date) row per title.
UPSERTED_DIMENSION = f"""
SELECT film_name,
       if(d.film_name IS NULL OR date_filmed <> title_date, title_date, date_filmed) AS date_filmed,
       poster_content, price, sales_rep, promo_code,
       if(d.film_name IS NULL OR d.date_filmed <> title_date, {LOAD_DATE}, load_date) AS load_date,
       cust_id, source_timestamp
FROM film_dim d FULL JOIN titles USING (film_name)
"""

# Requires the page and film CTEs to be defined first.
REQUIRED_URLS_CTES = """
sold_entries AS (FROM entries WHERE ship_name IN (SELECT poster_content FROM poster_sales)),
needed_pages AS (
    SELECT url, url IN (SELECT url FROM pages) AS usable
    FROM (SELECT url FROM judged_pages WHERE ends_with(url, '?page=1')
          UNION SELECT next_url FROM pages WHERE next_url IS NOT NULL)
),
needed_films AS (
    SELECT DISTINCT url, url IN (SELECT film_url FROM films) AS usable
    FROM (SELECT unnest(films) AS url FROM sold_entries) WHERE url IS NOT NULL
)"""

PURCHASES_CTE = f"""
purchases AS (
    FROM film_sales
    QUALIFY row_number() OVER (
        PARTITION BY poster_content, cust_id ORDER BY {SALE_PRECEDENCE_ORDER}) = 1
)"""
