"""Reference SQL for the crawl jobs when replaying a saved crawl."""

from lobbycard.plans.shared_sql import FILMS_CTES, PAGES_CTES

_PAGE_WALKS_CTE = """
walks(start_url, page_url, seen) AS (
    SELECT url, url, [url] FROM ship_pages WHERE ends_with(url, '?page=1')
    UNION ALL
    SELECT start_url, next_url, list_append(seen, next_url)
    FROM walks JOIN pages ON page_url = url WHERE NOT list_contains(seen, next_url)
)"""

PAGE_WALKS_SQL = f"""
WITH RECURSIVE {PAGES_CTES}, {_PAGE_WALKS_CTE}
SELECT start_url, page_url, (len(seen) - 1)::INT AS hop, len(ships)::INT AS ship_count,
       CASE WHEN page_url NOT IN (SELECT url FROM ship_pages) THEN 'missing'
            WHEN url IS NULL THEN 'unusable'
            WHEN next_url IS NULL THEN 'last'
            WHEN list_contains(seen, next_url) THEN 'loop' ELSE 'linked' END AS state
FROM walks LEFT JOIN pages ON page_url = url
"""

CRAWLED_RESPONSES_SQL = f"""
WITH RECURSIVE {PAGES_CTES}, {FILMS_CTES}, {_PAGE_WALKS_CTE},
answers AS (
    SELECT DISTINCT page_url AS url, 'page' AS kind, status, problem
    FROM walks LEFT JOIN judged_pages ON page_url = judged_pages.url
    UNION ALL
    SELECT DISTINCT film_url, 'film', judged_films.status, judged_films.problem
    FROM links LEFT JOIN judged_films ON film_url = judged_films.url
    WHERE links.url IN (SELECT page_url FROM walks)
      AND ship_name IN (SELECT poster_content FROM poster_sales)
)
SELECT url, kind, status, status IS NOT NULL AND problem IS NULL AS usable,
       if(status IS NULL, 'no_answer', problem) AS problem
FROM answers
"""

LISTED_FILMS_SQL = f"""
WITH {PAGES_CTES}, {FILMS_CTES}
SELECT film_url, status, film_name IS NOT NULL AS usable, film_name, release_date
FROM (SELECT DISTINCT film_url FROM links)
LEFT JOIN films USING (film_url) LEFT JOIN film_docs ON film_url = url
"""
