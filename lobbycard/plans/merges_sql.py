"""Reference SQL for the jobs that merge the staged feed."""

from lobbycard.plans.shared_sql import (
    LOAD_DATE,
    VALID_FEED_CTE,
    UPSERTED_DIMENSION,
    parse_date_sql,
    build_merge_ctes,
    wildcard_key_match_sql,
    exceeds_width_sql,
)

_MERGED_FEED_CTES = f"{VALID_FEED_CTE}, {build_merge_ctes('film_sales')}"

MERGED_WAREHOUSE_SQL = f"WITH {_MERGED_FEED_CTES} FROM merged"

WAREHOUSE_WITH_ABSENT_ROWS_SQL = f"""
WITH {VALID_FEED_CTE}
FROM film_sales
UNION ALL
SELECT film_name, date_filmed, poster_content, price, sales_rep, promo_code, {LOAD_DATE}, cust_id,
       source_timestamp
FROM used WHERE NOT {wildcard_key_match_sql("film_sales", "used")}
"""

REDATED_WAREHOUSE_SQL = f"""
WITH titles AS (
    SELECT film_name, max({parse_date_sql("release_date")}) AS title_date FROM staged_sales GROUP BY ALL
)
SELECT w.* REPLACE (
    if(w.date_filmed <> title_date, title_date, w.date_filmed) AS date_filmed,
    if(w.date_filmed <> title_date, {LOAD_DATE}, load_date) AS load_date
)
FROM film_sales w LEFT JOIN titles USING (film_name)
"""

OVERWRITTEN_WAREHOUSE_SQL = f"""
WITH {_MERGED_FEED_CTES}
SELECT * EXCLUDE (new, title_date, overwritten, redated) FROM compared WHERE NOT overwritten
UNION ALL
SELECT film_name, date_filmed, poster_content, new.price, new.sales_rep, new.promo_code,
       {LOAD_DATE}, cust_id, new.source_timestamp
FROM compared WHERE overwritten
"""

UPSERTED_DIMENSION_SQL = f"""
WITH titles AS (
    SELECT film_name, max({parse_date_sql("release_date")}) AS title_date FROM staged_sales
    WHERE film_name IS NOT NULL AND NOT {exceeds_width_sql("film_name", 200)}
      AND (release_date IS NULL OR {parse_date_sql("release_date")} IS NOT NULL)
    GROUP BY ALL
)
{UPSERTED_DIMENSION}
"""

MERGE_ACTIONS_SQL = f"""
WITH {_MERGED_FEED_CTES},
matches AS (
    SELECT film_name, poster_content, cust_id, count(*) AS matched_rows,
           bool_or(overwritten) AS overwrites,
           bool_or(price IS DISTINCT FROM new.price OR sales_rep IS DISTINCT FROM new.sales_rep
                   OR promo_code IS DISTINCT FROM new.promo_code
                   OR source_timestamp IS DISTINCT FROM new.source_timestamp) AS changes
    FROM compared GROUP BY ALL
)
SELECT film_name, poster_content, cust_id, staged_rows, coalesce(matched_rows, 0) AS matched_rows,
       CASE WHEN overwrites THEN 'update' WHEN changes THEN 'ignored_change'
            WHEN NOT changes THEN 'unchanged'
            WHEN {wildcard_key_match_sql("film_sales", "kept")} THEN 'blocked' ELSE 'insert' END AS action
FROM kept LEFT JOIN matches USING (film_name, poster_content, cust_id)
"""

CHANGED_ROWS_SQL = f"""
WITH {_MERGED_FEED_CTES}
SELECT film_name, poster_content, cust_id, overwritten, redated,
       date_filmed AS old_date_filmed, if(redated, title_date, date_filmed) AS new_date_filmed,
       source_timestamp AS old_version,
       if(overwritten, new.source_timestamp, source_timestamp) AS new_version,
       price AS old_price, if(overwritten, new.price, price) AS new_price,
       sales_rep AS old_sales_rep, if(overwritten, new.sales_rep, sales_rep) AS new_sales_rep,
       promo_code AS old_promo_code, if(overwritten, new.promo_code, promo_code) AS new_promo_code,
       count(*) AS row_count
FROM compared WHERE overwritten OR redated GROUP BY ALL
"""

REFRESHED_SUMMARY_SQL = f"""
WITH {_MERGED_FEED_CTES}
SELECT film_name, count(*) FILTER (is_old) AS rows_before,
       count(*) FILTER (NOT is_old) AS rows_after,
       coalesce(sum(price) FILTER (is_old), 0)::DECIMAL(28, 2) AS price_before,
       coalesce(sum(price) FILTER (NOT is_old), 0)::DECIMAL(28, 2) AS price_after
FROM (SELECT *, true AS is_old FROM film_sales UNION ALL SELECT *, false FROM merged) GROUP BY ALL
"""
