"""SQL equivalents of the exact (non-approximate) summaries."""

from lobbycard.plans.shared_sql import IS_SHIP, PAGES_CTES, PURCHASES_CTE, SALES_CTE

FILM_TOTALS_SQL = """
SELECT film_name, max(date_filmed) AS date_filmed, count(*) AS row_count,
       count(DISTINCT cust_id) AS customers, count(DISTINCT poster_content) AS posters,
       sum(price)::DECIMAL(28, 2) AS price_total, min(source_timestamp) AS first_sale,
       max(source_timestamp) AS last_sale
FROM film_sales GROUP BY film_name
"""

POSTER_TOTALS_SQL = f"""
WITH {PURCHASES_CTE}
SELECT poster_content, count(*) AS purchases, count(cust_id) AS customers,
       sum(price)::DECIMAL(28, 2) AS price_total,
       (SELECT count(DISTINCT film_name) FROM film_sales w
        WHERE w.poster_content IS NOT DISTINCT FROM p.poster_content) AS films
FROM purchases p GROUP BY poster_content
"""

PURCHASE_CUBE_SQL = f"""
WITH {PURCHASES_CTE}
SELECT grouping(sales_rep, promo_code, sale_year)::INT AS rolled_up, sales_rep, promo_code,
       sale_year, count(*) AS purchases, count(DISTINCT cust_id) AS customers,
       sum(price)::DECIMAL(28, 2) AS price_total
FROM (SELECT *, year(source_timestamp)::INT AS sale_year FROM purchases)
GROUP BY CUBE (sales_rep, promo_code, sale_year) HAVING count(*) > 0
"""

ALLOCATED_PRICES_SQL = f"""
WITH {PURCHASES_CTE},
shares AS (
    SELECT *, count(*) OVER (PARTITION BY poster_content, cust_id) AS films
    FROM (SELECT DISTINCT film_name, poster_content, cust_id FROM film_sales)
)
SELECT s.film_name, count(*) AS purchases, count(*) FILTER (films = 1) AS sole_purchases,
       sum(coalesce(price, 0)::DOUBLE / films) AS allocated_price
FROM shares s JOIN purchases p
  ON s.poster_content IS NOT DISTINCT FROM p.poster_content
 AND s.cust_id IS NOT DISTINCT FROM p.cust_id
GROUP BY ALL
"""

MONTHLY_SHIP_SHARE_SQL = f"""
WITH {PAGES_CTES}, {SALES_CTE}
SELECT date_trunc('month', source_timestamp)::DATE AS sale_month, count(*) AS sale_count,
       count(*) FILTER (is_ship) AS ship_sale_count,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total,
       coalesce(sum(price) FILTER (is_ship), 0)::DECIMAL(28, 2) AS ship_price_total,
       ship_sale_count / sale_count AS ship_share
FROM (SELECT *, {IS_SHIP} AS is_ship FROM sales) GROUP BY 1
"""
