"""Reference SQL for the counts reported by the load's data quality checks."""

from lobbycard.plans.shared_sql import ENRICHED_SALES_CTES, REQUIRED_URLS_CTES

GUARD_COUNTS_SQL = f"""
WITH {ENRICHED_SALES_CTES}, {REQUIRED_URLS_CTES}
SELECT *, violations = 0 AS passed FROM (
    SELECT 'pages' AS guard, count(*) AS checked, count(*) FILTER (NOT usable) AS violations
    FROM needed_pages
    UNION ALL SELECT 'film_lists', count(*), count(*) FILTER (films IS NULL) FROM sold_entries
    UNION ALL SELECT 'films', count(*), count(*) FILTER (NOT usable) FROM needed_films
    UNION ALL SELECT 'not_empty', 1, (count(*) = 0)::BIGINT FROM needed_films
    UNION ALL SELECT 'matched_sales', count(*), count(*) FILTER (ship_name IS NULL)
    FROM poster_sales
    LEFT JOIN (SELECT DISTINCT ship_name FROM ship_films) ON poster_content = ship_name
)
"""
