"""Validation of raw, string-typed point-of-sale entries against the source table's constraints.

Email addresses are read only for validation and are excluded from all outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lobbycard.functions.dates import parse_date
from lobbycard.functions.numbers import parse_number
from lobbycard.model import QUARANTINED_ENTRIES, SALES_SCHEMA, COLUMN_WIDTHS
from lobbycard.operators.constraints import (
    Constraint,
    valid_date,
    valid_number,
    required,
    split_by_validity,
    find_violations,
    within_width,
)
from lobbycard.sources.store import Store
from lobbycard.sources.tables import read_table

ADMITTED_ENTRIES_TABLE = "admitted_entries"

_TEXT_COLUMNS = ("poster_content", "email", "sales_rep", "promo_code")
_NUMERIC_COLUMN_TYPES = {
    name: SALES_SCHEMA[name].dataType for name in ("quantity", "price", "cust_id")
}


def build_entry_constraints() -> list[Constraint]:
    """Build the source table constraints that each entry must satisfy."""
    return [
        required("email"),
        *(within_width(column, COLUMN_WIDTHS[column]) for column in _TEXT_COLUMNS),
        *(
            valid_number(column, data_type)
            for column, data_type in _NUMERIC_COLUMN_TYPES.items()
        ),
        valid_date("sale_date"),
    ]


def check_sale_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's invalid columns and violated rules, deduplicating redeliveries."""
    violations = find_violations(
        read_table(spark, data_dir, "sale_entries"), build_entry_constraints()
    )
    return violations.select("entry_id", "column_name", "rule").distinct()


def admit_sale_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse, deduplicate, store and return the valid entries; quarantine the invalid ones."""
    valid_entries, invalid_entries = split_by_validity(
        read_table(spark, data_dir, "sale_entries"), build_entry_constraints()
    )
    numeric_columns = {
        column: parse_number(col(column), data_type)
        for column, data_type in _NUMERIC_COLUMN_TYPES.items()
    }
    typed_entries = valid_entries.withColumns(
        {**numeric_columns, "sale_date": parse_date("sale_date")}
    )
    store = Store(spark, store_dir)
    rejected_entries = invalid_entries.drop("email").distinct()
    store.publish(
        {ADMITTED_ENTRIES_TABLE: typed_entries.drop("email", "received_at").distinct()},
        append={
            QUARANTINED_ENTRIES: store.lacking(QUARANTINED_ENTRIES, rejected_entries)
        },
    )
    return store.read(ADMITTED_ENTRIES_TABLE)
