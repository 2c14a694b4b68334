"""Reference SQL for the expected results of the recovery drill."""

from lobbycard.plans.shared_sql import LOAD_DATE, VALID_FEED_CTE, build_merge_ctes


def _drill_finding_sql(attempt: int, warehouse_table: str, staging_left: str) -> str:
    return f"""
SELECT {attempt} AS attempt, count(*) AS row_count,
       coalesce(sum(price), 0)::DECIMAL(28, 2) AS price_total,
       count(*) FILTER (load_date = {LOAD_DATE} + ({attempt - 3})) AS stamped_rows,
       {staging_left} AS staging_left
FROM {warehouse_table}"""


DRILL_FINDINGS_SQL = f"""
WITH {VALID_FEED_CTE}, {build_merge_ctes("film_sales")}
{_drill_finding_sql(1, "film_sales", "true")}
UNION ALL {_drill_finding_sql(2, "film_sales", "true")}
UNION ALL {_drill_finding_sql(3, "merged", "false")}
UNION ALL {_drill_finding_sql(4, "merged", "false")}
"""
