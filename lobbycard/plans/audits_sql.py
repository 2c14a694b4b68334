"""Reference SQL for the warehouse audits."""

from string import ascii_lowercase, ascii_uppercase

from lobbycard.plans.shared_sql import SALE_PRECEDENCE_ORDER, PAGES_CTES, SALES_CTE


def _normalize_text_sql(expr: str) -> str:
    return f"nullif(translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '')"


CUSTOMER_EMAILS_CTE = f"addresses AS (SELECT DISTINCT {_normalize_text_sql('email')} AS address FROM poster_sales)"


def is_customer_email_sql(expr: str) -> str:
    """Build a SQL predicate for whether ``expr`` matches an email in the ``addresses`` CTE."""
    return f"EXISTS (FROM addresses WHERE address = {_normalize_text_sql(expr)})"


BROKEN_KEYS_SQL = """
SELECT film_name, poster_content, cust_id, sum(copies)::BIGINT AS row_count,
       count(*) AS distinct_rows, count(DISTINCT source_timestamp) AS versions,
       poster_content IS NULL OR cust_id IS NULL AS has_null
FROM (SELECT *, count(*) AS copies FROM film_sales GROUP BY ALL)
GROUP BY film_name, poster_content, cust_id HAVING row_count > 1 OR has_null
"""

DISAGREEING_PURCHASES_SQL = f"""
WITH {PAGES_CTES}, {SALES_CTE},
source AS (
    FROM sales WHERE poster_content IN (SELECT ship_name FROM entries WHERE len(films) > 0)
    QUALIFY row_number() OVER (
        PARTITION BY poster_content, cust_id ORDER BY {SALE_PRECEDENCE_ORDER}) = 1
)
SELECT poster_content, cust_id,
       CASE WHEN count(w.film_name) = 0 THEN 'missing'
            WHEN count(s.cust_id) = 0 THEN 'orphan'
            WHEN bool_or(w.source_timestamp IS DISTINCT FROM s.source_timestamp) THEN 'stale'
            WHEN bool_or(w.price IS DISTINCT FROM s.price
                         OR w.sales_rep IS DISTINCT FROM s.sales_rep
                         OR w.promo_code IS DISTINCT FROM s.promo_code) THEN 'drifted'
            END AS finding,
       count(w.film_name) AS warehouse_rows, max(s.source_timestamp) AS source_date,
       max(w.source_timestamp) AS warehouse_date
FROM source s FULL JOIN film_sales w USING (poster_content, cust_id)
WHERE poster_content IS NOT NULL AND cust_id IS NOT NULL
GROUP BY 1, 2 HAVING finding IS NOT NULL
"""

LEAK_COUNTS_SQL = f"""
WITH {CUSTOMER_EMAILS_CTE},
cells AS (
    SELECT 'staged_sales' AS table_name, column_name, value FROM staged_sales
    UNPIVOT (value FOR column_name IN (film_name, ship_names, sales_rep, promo_code))
    UNION ALL SELECT 'film_sales', column_name, value FROM film_sales
    UNPIVOT (value FOR column_name IN (film_name, poster_content, sales_rep, promo_code))
    UNION ALL SELECT 'film_dim', column_name, value FROM film_dim
    UNPIVOT (value FOR column_name IN (film_name, poster_content, sales_rep, promo_code))
),
audited AS (
    SELECT table_name, unnest(['film_name', poster, 'sales_rep', 'promo_code']) AS column_name
    FROM (VALUES ('staged_sales', 'ship_names'), ('film_sales', 'poster_content'),
                 ('film_dim', 'poster_content')) t(table_name, poster)
)
SELECT table_name, column_name, count(value) AS checked_rows, count(address) AS leaked_rows,
       count(DISTINCT address) AS leaked_addresses
FROM audited LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN addresses ON address = {_normalize_text_sql("value")}
GROUP BY ALL
"""
