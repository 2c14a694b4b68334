"""Reference SQL for the data quality checks on the staged feed."""

from lobbycard.plans.shared_sql import parse_date_sql, exceeds_width_sql

REFUSED_VALUES_SQL = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT staged_on, 'film_name' AS column_name, 'required' AS rule, film_name AS bad_value
    FROM staged_sales WHERE film_name IS NULL
    UNION ALL SELECT staged_on, 'film_name', 'too_wide', film_name
    FROM staged_sales WHERE {exceeds_width_sql("film_name", 200)}
    UNION ALL SELECT staged_on, 'ship_names', 'too_wide', ship_names
    FROM staged_sales WHERE {exceeds_width_sql("ship_names", 18)}
    UNION ALL SELECT staged_on, 'sales_rep', 'too_wide', sales_rep
    FROM staged_sales WHERE {exceeds_width_sql("sales_rep", 17)}
    UNION ALL SELECT staged_on, 'promo_code', 'too_wide', promo_code
    FROM staged_sales WHERE {exceeds_width_sql("promo_code", 5)}
    UNION ALL SELECT staged_on, 'release_date', 'bad_date', release_date
    FROM staged_sales WHERE release_date IS NOT NULL AND {parse_date_sql("release_date")} IS NULL
) GROUP BY ALL
"""

CONFLICTING_DATES_SQL = f"""
WITH dated AS (
    SELECT *, {parse_date_sql("release_date")} AS released,
           count(DISTINCT release_date) OVER (PARTITION BY film_name, staged_on) AS batch_dates
    FROM staged_sales WHERE film_name IS NOT NULL AND released IS NOT NULL
)
SELECT film_name, count(DISTINCT released) AS date_count, min(released) AS earliest_date,
       max(released) AS latest_date, count(DISTINCT film_url) AS url_count,
       max(batch_dates) > 1 AS same_batch
FROM dated GROUP BY ALL HAVING date_count > 1
"""
