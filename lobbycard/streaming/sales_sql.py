"""Reference SQL for the final state of the sales streams after all input is processed."""

from lobbycard.plans.shared_sql import (
    ENRICHED_SALES_CTES,
    IS_SHIP,
    PAGES_CTES,
    SALES_CTE,
    build_merge_ctes,
)

SHIP_SALES_SQL = f"WITH {PAGES_CTES}, {SALES_CTE} FROM sales WHERE {IS_SHIP}"

STREAMED_WAREHOUSE_SQL = f"""
WITH {ENRICHED_SALES_CTES}, {build_merge_ctes("(FROM film_sales LIMIT 0)")}
FROM merged
"""

MONTHLY_FILM_SALES_SQL = f"""
WITH {ENRICHED_SALES_CTES}
SELECT film_name, date_trunc('month', source_timestamp)::DATE AS sale_month,
       count(*) AS sale_count, sum(price)::DECIMAL(28, 2) AS price_total
FROM (SELECT DISTINCT * EXCLUDE (film_url, date_filmed) FROM used) GROUP BY ALL
"""
