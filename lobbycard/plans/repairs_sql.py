"""Reference SQL for the repair jobs."""

from lobbycard.plans.audits_sql import CUSTOMER_EMAILS_CTE, is_customer_email_sql
from lobbycard.plans.shared_sql import (
    FILMS_CTES,
    SALE_PRECEDENCE_ORDER,
    LOAD_DATE,
    LOGGED_FILMS_CTES,
)

COMPACTED_WAREHOUSE_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY film_name, poster_content, cust_id) - 1 AS removed_rows
FROM film_sales
QUALIFY row_number() OVER (
    PARTITION BY film_name, poster_content, cust_id
    ORDER BY {SALE_PRECEDENCE_ORDER}, load_date DESC NULLS LAST, date_filmed DESC NULLS LAST) = 1
"""

RETITLED_WAREHOUSE_SQL = f"""
WITH {FILMS_CTES}, {LOGGED_FILMS_CTES},
former AS (
    SELECT logged_films.film_name, min(films.film_name) AS new_name
    FROM logged_films JOIN films USING (film_url)
    WHERE logged_films.film_name NOT IN (SELECT film_name FROM films)
    GROUP BY ALL HAVING count(DISTINCT films.film_name) = 1
)
SELECT w.* REPLACE (
    coalesce(new_name, w.film_name) AS film_name,
    if(new_name IS NULL, load_date, {LOAD_DATE}) AS load_date
)
FROM film_sales w LEFT JOIN former USING (film_name)
WHERE NOT EXISTS (
    FROM film_sales other WHERE other.film_name = new_name
     AND other.poster_content IS NOT DISTINCT FROM w.poster_content
     AND other.cust_id IS NOT DISTINCT FROM w.cust_id)
"""

SWAPPED_DATES_SQL = f"""
WITH {FILMS_CTES}
SELECT DISTINCT film_name, date_filmed AS stored_date, release_date AS true_date
FROM film_dim d JOIN films USING (film_name)
WHERE year(date_filmed) = year(release_date) AND month(date_filmed) = day(release_date)
  AND day(date_filmed) = month(release_date)
  AND NOT EXISTS (FROM films f WHERE f.film_name = d.film_name AND f.release_date = date_filmed)
"""

SCRUBBED_WAREHOUSE_SQL = f"""
WITH {CUSTOMER_EMAILS_CTE}
SELECT w.* REPLACE (
    if({is_customer_email_sql("w.sales_rep")}, NULL, sales_rep) AS sales_rep,
    if({is_customer_email_sql("w.promo_code")}, NULL, promo_code) AS promo_code,
    if({is_customer_email_sql("w.sales_rep")} OR {is_customer_email_sql("w.promo_code")}, {LOAD_DATE}, load_date)
        AS load_date
)
FROM film_sales w
"""
