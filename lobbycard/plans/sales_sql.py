"""Reference SQL for the sales extract."""

from lobbycard.plans.shared_sql import SALES_CTE

DISTINCT_SALES_SQL = f"WITH {SALES_CTE} FROM sales"
