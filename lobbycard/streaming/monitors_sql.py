"""Reference SQL for the final state of the monitoring streams after all input is processed."""

from lobbycard.plans.shared_sql import LOGGED_FILMS_CTES, parse_date_sql

LATEST_FILMS_SQL = f"""
WITH {LOGGED_FILMS_CTES}
SELECT film_url, film_name, release_date, fetched_at, fetch_id FROM logged_films
QUALIFY row_number() OVER (PARTITION BY film_url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

HOURLY_HEALTH_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
       if(contains(url, '/films/'), 'film', 'page') AS kind, count(*) AS requests,
       count(*) FILTER (status IS NULL) AS unanswered,
       count(*) FILTER (status <> 200) AS bad_status,
       (unanswered + bad_status) / requests AS failure_rate
FROM (SELECT DISTINCT * EXCLUDE (body) FROM fetch_log) GROUP BY 1, 2
"""

DAILY_INTAKE_SQL = f"""
WITH deliveries AS (
    SELECT entry_id, timezone('UTC', received_at)::DATE AS received_day,
           received_day - {parse_date_sql("sale_date")} AS delay
    FROM sale_entries
)
SELECT received_day, count(DISTINCT entry_id) AS entries, count(*) - entries AS redeliveries,
       count(DISTINCT entry_id) FILTER (delay IS NULL) AS undated,
       count(DISTINCT entry_id) FILTER (delay > 1) AS late_entries,
       max(delay)::INT AS max_delay_days
FROM deliveries GROUP BY received_day
"""
