"""Reference SQL for the end-to-end loads."""

from lobbycard.plans.shared_sql import (
    ENRICHED_SALES_CTES,
    REQUIRED_URLS_CTES,
    UPSERTED_DIMENSION,
    build_film_ctes,
    build_merge_ctes,
    exceeds_width_sql,
    build_page_ctes,
)

_CRAWL_IS_COMPLETE = """
    NOT EXISTS (FROM needed_pages WHERE NOT usable)
    AND NOT EXISTS (FROM needed_films WHERE NOT usable)
    AND NOT EXISTS (FROM sold_entries WHERE films IS NULL)"""

_ACCEPTED_SALES_CTES = f"""{ENRICHED_SALES_CTES}, {REQUIRED_URLS_CTES},
accepted AS (
    FROM used WHERE {_CRAWL_IS_COMPLETE} AND NOT EXISTS (
        FROM used WHERE {exceeds_width_sql("poster_content", 18)} OR {exceeds_width_sql("sales_rep", 17)}
                     OR {exceeds_width_sql("promo_code", 5)})
)"""

LOADED_WAREHOUSE_SQL = f"""
WITH {_ACCEPTED_SALES_CTES}, {build_merge_ctes("film_sales", "accepted")}
FROM merged
"""

FIRST_WAREHOUSE_SQL = f"""
WITH {_ACCEPTED_SALES_CTES}, {build_merge_ctes("(FROM film_sales LIMIT 0)", "accepted")}
FROM merged
"""

LOADED_DIMENSION_SQL = f"""
WITH {ENRICHED_SALES_CTES}, {REQUIRED_URLS_CTES},
titles AS (
    SELECT film_name, max(date_filmed) AS title_date FROM used WHERE {_CRAWL_IS_COMPLETE} GROUP BY ALL
)
{UPSERTED_DIMENSION}
"""

BLOCKING_URLS_SQL = f"""
WITH crawl AS (
    FROM fetch_log
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
{build_page_ctes("(FROM crawl WHERE NOT contains(url, '/films/'))")},
{build_film_ctes("(FROM crawl WHERE contains(url, '/films/'))")},
{REQUIRED_URLS_CTES}
SELECT *, (SELECT count(*) FROM film_sales) AS warehouse_rows FROM (
    SELECT url, if(url IN (SELECT url FROM crawl), 'unusable', 'not_fetched') AS problem
    FROM (FROM needed_pages UNION FROM needed_films) WHERE NOT usable
    UNION SELECT url, 'no_film_list' FROM sold_entries WHERE films IS NULL
)
"""
