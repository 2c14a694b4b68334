"""Reference SQL for the exact audience reports."""

_CUSTOMER_FILMS_CTE = """
customer_films AS (
    SELECT DISTINCT cust_id, film_name, year(date_filmed)::INT AS released,
           released // 10 * 10 AS decade
    FROM film_sales WHERE cust_id IS NOT NULL AND date_filmed IS NOT NULL
)"""

SEGMENT_DECADES_SQL = """
WITH used AS (
    SELECT cust_id, segment, (year(date_filmed) // 10 * 10)::INT AS decade
    FROM film_sales JOIN buyer_profiles USING (cust_id)
)
SELECT decade, segment, count(DISTINCT cust_id) AS customers,
       customers / (SELECT count(DISTINCT cust_id) FROM used everyone
                    WHERE everyone.segment IS NOT DISTINCT FROM used.segment) AS share
FROM used GROUP BY decade, segment
"""

YEAR_CORRELATIONS_SQL = f"""
WITH {_CUSTOMER_FILMS_CTE}
SELECT segment, count(*) AS observations, avg(released - birth_year) AS mean_age_at_release,
       CASE WHEN count(DISTINCT birth_year) > 1 AND count(DISTINCT released) > 1
            THEN corr(birth_year, released) END AS correlation
FROM customer_films JOIN buyer_profiles USING (cust_id) WHERE birth_year > 1900 GROUP BY segment
"""

COHORT_TABLE_SQL = f"""
WITH {_CUSTOMER_FILMS_CTE},
seen AS (
    SELECT DISTINCT cust_id, birth_year // 10 * 10 AS birth_decade, decade AS release_decade
    FROM customer_films JOIN buyer_profiles USING (cust_id) WHERE birth_year > 1900
),
cohorts AS (SELECT birth_decade, count(*) AS cohort_total FROM seen GROUP BY ALL),
eras AS (SELECT release_decade, count(*) AS era_total FROM seen GROUP BY ALL),
grid AS (SELECT *, unnest((SELECT list(eras) FROM eras), recursive := true) FROM cohorts)
SELECT birth_decade, release_decade, count(cust_id) AS observed,
       cohort_total * era_total / total AS expected, observed / expected AS lift,
       (observed - expected) ** 2 / expected AS chi_square
FROM (SELECT *, (SELECT count(*) FROM seen) AS total FROM grid)
LEFT JOIN seen USING (birth_decade, release_decade)
GROUP BY birth_decade, release_decade, cohort_total, era_total, total
"""

CUSTOMER_ERAS_SQL = f"""
WITH {_CUSTOMER_FILMS_CTE}
SELECT cust_id, birth_year, segment, count(*) AS films, min(released) AS first_year,
       max(released) AS last_year, median(released) AS median_year,
       first(decade ORDER BY in_decade DESC, decade) AS favourite_decade
FROM (SELECT *, count(*) OVER (PARTITION BY cust_id, decade) AS in_decade FROM customer_films)
LEFT JOIN buyer_profiles USING (cust_id) GROUP BY ALL
"""

TOP_FILMS_SQL = """
SELECT segment,
       (row_number() OVER (PARTITION BY segment ORDER BY customers DESC, film_name))::INT AS place,
       film_name, customers
FROM (
    SELECT segment, film_name, count(DISTINCT cust_id) AS customers
    FROM film_sales JOIN buyer_profiles USING (cust_id) GROUP BY ALL
) QUALIFY place <= 10
"""

SHARED_AUDIENCES_SQL = """
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY film_name) AS size
    FROM (SELECT DISTINCT film_name, cust_id FROM film_sales WHERE cust_id IS NOT NULL)
)
SELECT a.film_name AS film_a, b.film_name AS film_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.cust_id = b.cust_id AND a.film_name < b.film_name
GROUP BY film_a, film_b, a.size, b.size HAVING shared >= 3
"""
