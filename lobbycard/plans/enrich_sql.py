"""Reference SQL for the jobs that enrich sales with catalogue data."""

from lobbycard.plans.shared_sql import (
    ENRICHED_SALES_CTES,
    SALE_PRECEDENCE_ORDER,
    IS_SHIP,
    PAGES_CTES,
    SALES_CTE,
)

SOLD_SHIP_LINKS_SQL = f"""
WITH {PAGES_CTES}
SELECT ship_name, film_url, count(*) AS listings
FROM links WHERE ship_name IN (SELECT poster_content FROM poster_sales) GROUP BY ALL
"""

SHIP_RELEASE_SPANS_SQL = f"""
WITH {ENRICHED_SALES_CTES}
SELECT ship_name AS poster_content, count(*) AS films,
       count(*) FILTER (release_date IS NULL) AS undated_films,
       first(film_name ORDER BY release_date, film_name)
           FILTER (release_date IS NOT NULL) AS first_film,
       min(release_date) AS first_release,
       last(film_name ORDER BY release_date, film_name)
           FILTER (release_date IS NOT NULL) AS latest_film,
       max(release_date) AS latest_release, sale_rows
FROM ship_films
JOIN (SELECT poster_content AS ship_name, count(*) AS sale_rows FROM poster_sales GROUP BY ALL)
USING (ship_name)
GROUP BY ALL
"""

STAGED_SALES_SQL = f"""
WITH {ENRICHED_SALES_CTES}
SELECT film_url, poster_content AS ship_names, release_date::VARCHAR AS release_date, film_name,
       price, sales_rep, promo_code, cust_id, source_timestamp
FROM sales LEFT JOIN ship_films ON poster_content = ship_name
"""

REJECTED_SALES_SQL = f"""
WITH {ENRICHED_SALES_CTES}
SELECT *, CASE WHEN poster_content IS NULL THEN 'no_poster'
               WHEN NOT {IS_SHIP} THEN 'not_a_ship' ELSE 'no_film' END AS reason
FROM sales ANTI JOIN ship_films ON poster_content = ship_name
"""

SALE_VERSIONS_SQL = f"""
WITH {PAGES_CTES}, {SALES_CTE},
days AS (
    FROM sales WHERE cust_id IS NOT NULL AND source_timestamp IS NOT NULL AND {IS_SHIP}
    QUALIFY row_number() OVER (
        PARTITION BY poster_content, cust_id, source_timestamp ORDER BY {SALE_PRECEDENCE_ORDER}) = 1
)
SELECT poster_content, cust_id, source_timestamp AS valid_from,
       lead(source_timestamp) OVER purchase AS valid_to,
       (row_number() OVER purchase)::INT AS version_no, price, sales_rep, promo_code
FROM days WINDOW purchase AS (PARTITION BY poster_content, cust_id ORDER BY source_timestamp)
"""

NAME_COVERAGE_SQL = f"""
WITH {PAGES_CTES}, {SALES_CTE},
ships AS (
    SELECT ship_name AS name, count(DISTINCT film_url) AS film_count
    FROM (SELECT DISTINCT ship_name FROM entries) LEFT JOIN links USING (ship_name) GROUP BY ALL
),
posters AS (
    SELECT poster_content AS name, count(*) AS sale_count, count(DISTINCT cust_id) AS customers
    FROM sales GROUP BY ALL
)
SELECT name, CASE WHEN ships.name IS NULL THEN 'sales_only'
                  WHEN posters.name IS NULL THEN 'catalogue_only' ELSE 'both' END AS side,
       coalesce(film_count, 0) AS film_count, coalesce(sale_count, 0) AS sale_count,
       coalesce(customers, 0) AS customers
FROM ships FULL JOIN posters USING (name) WHERE name IS NOT NULL
"""
