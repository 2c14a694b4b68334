"""Warehouse audits: key integrity, source reconciliation, and email address leaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from lobbycard.functions.numbers import sum_or_zero
from lobbycard.functions.text import fold_address
from lobbycard.model import DIMENSION, PURCHASE_KEY, SALE_ORDER_COLUMNS, WAREHOUSE_KEY
from lobbycard.operators.constraints import find_key_violations
from lobbycard.operators.joins import lookup_join, pack_key, unpack_key
from lobbycard.operators.measured import stash
from lobbycard.operators.rows import greatest_per_key, create_literal_df, union_by_name
from lobbycard.operators.sieve import prefilter_by_keys
from lobbycard.plans.catalogue import read_pages, explode_ship_entries
from lobbycard.plans.sales import read_sales
from lobbycard.plans.warehouse import read_warehouse
from lobbycard.schemas import STRING, build_schema
from lobbycard.sources.tables import read_table

_WAREHOUSE_TEXT_COLUMNS = ("film_name", "poster_content", "sales_rep", "promo_code")
_AUDITED_TEXT_COLUMNS = {
    "staged_sales": ("film_name", "ship_names", "sales_rep", "promo_code"),
    "film_sales": _WAREHOUSE_TEXT_COLUMNS,
    "film_dim": _WAREHOUSE_TEXT_COLUMNS,
}


def check_warehouse_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return warehouse keys that are duplicated or contain a null, with row and version counts."""
    warehouse = read_warehouse(spark, data_dir, store_dir)
    # Count keys first, so that full rows only need to be compared for invalid keys.
    invalid_keys = stash(
        pack_key(find_key_violations(warehouse, WAREHOUSE_KEY), WAREHOUSE_KEY)
    )
    candidates = prefilter_by_keys(
        pack_key(warehouse, WAREHOUSE_KEY), invalid_keys, ["_key"]
    )
    key_counts = (
        unpack_key(lookup_join(candidates, invalid_keys, ["_key"]))
        .distinct()
        .groupBy(*WAREHOUSE_KEY, "row_count", "has_null")
        .agg(
            count("*").alias("distinct_rows"),
            count_distinct("source_timestamp").alias("versions"),
        )
    )
    return key_counts.select(
        *WAREHOUSE_KEY, "row_count", "distinct_rows", "versions", "has_null"
    )


def reconcile_warehouse_to_source(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the purchases that differ between the warehouse and the source.

    A purchase is ``missing`` if it is only in the source, an ``orphan`` if it is only in the
    warehouse, ``stale`` if a row's timestamp differs from that of the latest source sale, or
    ``drifted`` if only the other values differ.
    """
    entries = explode_ship_entries(read_pages(spark, data_dir)).filter(
        array_size("films") > 0
    )
    loadable_posters = stash(
        entries.select(col("ship_name").alias("poster_content")).distinct()
    )
    sales = lookup_join(
        read_sales(spark, data_dir), loadable_posters, ["poster_content"], "semi"
    )
    sale_struct = struct(*SALE_ORDER_COLUMNS)
    # Union both sides to compare them in one aggregation. A purchase's warehouse rows all equal
    # the source sale if and only if their minimum and maximum do.
    combined = union_by_name(
        sales.select(*PURCHASE_KEY, sale_struct.alias("sold")),
        read_warehouse(spark, data_dir, store_dir).select(
            *PURCHASE_KEY, sale_struct.alias("stored")
        ),
    )
    purchases = greatest_per_key(
        combined.dropna(subset=PURCHASE_KEY),
        PURCHASE_KEY,
        ["sold"],
        least=F.min("stored"),
        greatest=F.max("stored"),
        warehouse_rows=count("stored"),
    )
    source_sale = col("sold")
    warehouse_min = col("least")
    warehouse_max = col("greatest")
    source_ts, min_ts, max_ts = (
        sale["source_timestamp"] for sale in (source_sale, warehouse_min, warehouse_max)
    )
    finding = (
        when(warehouse_max.isNull(), "missing")
        .when(source_sale.isNull(), "orphan")
        .when(~(min_ts.eqNullSafe(source_ts) & max_ts.eqNullSafe(source_ts)), "stale")
        .when(
            (warehouse_min != source_sale) | (warehouse_max != source_sale), "drifted"
        )
    )
    return purchases.select(
        *PURCHASE_KEY,
        finding.alias("finding"),
        "warehouse_rows",
        source_ts.alias("source_date"),
        max_ts.alias("warehouse_date"),
    ).dropna(subset=["finding"])


def read_customer_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct normalized customer emails as ``address``. Never store or output this PII."""
    emails = read_table(spark, data_dir, "poster_sales", "email")
    return emails.select(fold_address("email").alias("address")).distinct()


def email_leak_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the values matching a customer email in each staging and warehouse text column.

    Addresses can leak through the extract in other columns, such as ``sales_rep``. This job
    outputs only counts.
    """
    group_keys = ["table_name", "column_name"]
    tables = {
        "staged_sales": read_table(spark, data_dir, "staged_sales"),
        "film_sales": read_warehouse(spark, data_dir, store_dir),
        "film_dim": read_warehouse(spark, data_dir, store_dir, DIMENSION),
    }
    unpivoted = union_by_name(
        *(
            tables[table]
            .withColumn("table_name", lit(table))
            .unpivot("table_name", list(columns), "column_name", "value")
            for table, columns in _AUDITED_TEXT_COLUMNS.items()
        )
    )
    # Pre-aggregate to at most one row per address and audited column to avoid join skew.
    value_counts = unpivoted.dropna().groupBy(*group_keys, "value").count()
    normalized_counts = value_counts.groupBy(
        *group_keys, fold_address("value").alias("address")
    ).agg(F.sum("count").alias("rows"))
    customer_emails = read_customer_emails(spark, data_dir).withColumn(
        "leaked", lit(True)
    )
    audited_columns = [
        (table, column)
        for table, columns in _AUDITED_TEXT_COLUMNS.items()
        for column in columns
    ]
    audited_columns_df = create_literal_df(
        spark, audited_columns, build_schema(table_name=STRING, column_name=STRING)
    )
    return (
        union_by_name(
            normalized_counts.join(customer_emails, "address", "left"),
            audited_columns_df,
        )
        .groupBy(*group_keys)
        .agg(
            sum_or_zero("rows").alias("checked_rows"),
            sum_or_zero(when(col("leaked"), col("rows"))).alias("leaked_rows"),
            count("leaked").alias("leaked_addresses"),
        )
    )
