"""Reference SQL for the catalogue jobs."""

from lobbycard.plans.shared_sql import FILMS_CTES, PAGES_CTES

SHIP_ENTRIES_SQL = f"""
WITH {PAGES_CTES}
SELECT url AS page_url, entry_no::INT AS entry_no, ship_name, len(films)::INT AS film_count,
       next_url
FROM entries
"""

LINKS_AND_FILMS_SQL = f"""
WITH {PAGES_CTES}, {FILMS_CTES}
SELECT film_url, ship_name, film_name, release_date,
       CASE WHEN l.film_url IS NULL THEN 'film_only'
            WHEN films.film_url IS NULL THEN 'link_only' ELSE 'both' END AS side
FROM (SELECT DISTINCT ship_name, film_url FROM links) l FULL JOIN films USING (film_url)
"""
