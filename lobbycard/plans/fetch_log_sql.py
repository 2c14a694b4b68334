"""Reference SQL for the jobs that read the fetch log."""

from lobbycard.plans.shared_sql import LOGGED_FILMS_CTES, LOGGED_PAGES_CTES, PAGES_CTES

_VALIDATED_RESPONSES_CTES = f"""{LOGGED_PAGES_CTES}, {LOGGED_FILMS_CTES},
judged AS (
    SELECT *, 'page' AS kind FROM logged_judged_pages
    UNION ALL SELECT *, 'film' FROM logged_judged_films
)"""

FAILED_RESPONSES_SQL = f"""
WITH {_VALIDATED_RESPONSES_CTES}
SELECT DISTINCT fetch_id, url, kind, status, problem AS reason FROM judged WHERE problem IS NOT NULL
"""

OWED_URLS_SQL = f"""
WITH {_VALIDATED_RESPONSES_CTES},
owed AS (
    SELECT url FROM fetch_log
    UNION SELECT next_url FROM logged_pages WHERE next_url IS NOT NULL
    UNION SELECT film_url FROM logged_links
    EXCEPT SELECT url FROM judged WHERE problem IS NULL
)
SELECT url, if(contains(url, '/films/'), 'film', 'page') AS kind,
       count(DISTINCT fetch_id) AS attempts, max(fetched_at) AS last_fetched_at,
       last(status ORDER BY fetched_at, fetch_id) AS last_status
FROM owed LEFT JOIN fetch_log USING (url) GROUP BY url
"""

CHANGED_LINKS_SQL = f"""
WITH {LOGGED_PAGES_CTES}, {PAGES_CTES},
compared AS (
    SELECT url, last(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id
    FROM logged_pages SEMI JOIN pages USING (url) GROUP BY url
),
earlier AS (SELECT ship_name, film_url FROM logged_links SEMI JOIN compared USING (fetch_id)),
later AS (SELECT ship_name, film_url FROM links SEMI JOIN compared USING (url))
FROM (
    SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
) WHERE ship_name IS NOT NULL
"""

FILM_VERSIONS_SQL = f"""
WITH {LOGGED_FILMS_CTES},
flagged AS (
    SELECT *, film_name IS DISTINCT FROM lag(film_name) OVER film
              OR release_date IS DISTINCT FROM lag(release_date) OVER film AS starts
    FROM (SELECT DISTINCT * FROM logged_films)
    WINDOW film AS (PARTITION BY film_url ORDER BY fetched_at, fetch_id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY film_url ORDER BY fetched_at, fetch_id) AS run
    FROM flagged
)
SELECT film_url, run::INT AS version_no, film_name, release_date, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS fetches
FROM numbered GROUP BY ALL
"""
