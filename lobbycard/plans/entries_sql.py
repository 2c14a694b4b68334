"""Reference SQL for the jobs that validate point-of-sale entries."""

from lobbycard.plans.shared_sql import parse_date_sql, exceeds_width_sql


def _numeric_check_sql(column: str, pattern: str, sql_type: str) -> str:
    return f"""CASE WHEN NOT regexp_full_match({column}, '{pattern}') THEN 'bad_number'
        WHEN {column} IS NOT NULL AND try_cast({column} AS {sql_type}) IS NULL THEN 'out_of_range'
        END"""


_VALIDATION_CTES = f"""
judged AS (
    SELECT DISTINCT entry_id,
        CASE WHEN {exceeds_width_sql("poster_content", 18)} THEN 'too_wide' END AS poster_content,
        CASE WHEN email IS NULL THEN 'required'
             WHEN {exceeds_width_sql("email", 26)} THEN 'too_wide' END AS email,
        CASE WHEN {exceeds_width_sql("sales_rep", 17)} THEN 'too_wide' END AS sales_rep,
        CASE WHEN {exceeds_width_sql("promo_code", 5)} THEN 'too_wide' END AS promo_code,
        {_numeric_check_sql("quantity", "-?[0-9]+", "INT")} AS quantity,
        {_numeric_check_sql("cust_id", "-?[0-9]+", "BIGINT")} AS cust_id,
        {_numeric_check_sql("price", "-?[0-9]+([.][0-9]+)?", "DECIMAL(18, 2)")} AS price,
        CASE WHEN sale_date IS NOT NULL AND {parse_date_sql("sale_date")} IS NULL
             THEN 'bad_date' END AS sale_date
    FROM sale_entries
),
faults AS (UNPIVOT judged ON COLUMNS(* EXCLUDE entry_id) INTO NAME column_name VALUE rule)"""

ENTRY_FAULTS_SQL = f"WITH {_VALIDATION_CTES} FROM faults"

ADMITTED_ENTRIES_SQL = f"""
WITH {_VALIDATION_CTES}
SELECT DISTINCT entry_id, poster_content, try_cast(quantity AS INT) AS quantity,
       try_cast(price AS DECIMAL(18, 2)) AS price, sales_rep, promo_code,
       try_cast(sale_date AS DATE) AS sale_date, try_cast(cust_id AS BIGINT) AS cust_id
FROM sale_entries ANTI JOIN faults USING (entry_id)
"""
