"""Extract sales from the source, excluding customer emails and other unneeded columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from lobbycard.model import SALE_VALUE_COLUMNS, SALES_SCHEMA
from lobbycard.schemas import DATE
from lobbycard.sources.jdbc import Database
from lobbycard.sources.tables import read_table, stream_table

# Allowlist of source columns that an extract may read.
EXTRACT_COLUMNS = ("poster_content", *SALE_VALUE_COLUMNS, "cust_id", "sale_date")


def _with_source_timestamp(sales: DataFrame) -> DataFrame:
    return sales.withColumnRenamed("sale_date", "source_timestamp")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sales, including duplicates, with ``sale_date`` renamed to ``source_timestamp``."""
    return _with_source_timestamp(
        read_table(spark, data_dir, "poster_sales", *EXTRACT_COLUMNS)
    )


def stream_sales(spark: SparkSession, data_dir: str, batch_bytes: int) -> DataFrame:
    """Read the same rows as ``read_sales`` as a streaming DataFrame."""
    return _with_source_timestamp(
        stream_table(
            spark, data_dir, "poster_sales", *EXTRACT_COLUMNS, batch_bytes=batch_bytes
        )
    )


def read_database_sales(
    spark: SparkSession, source: Database, table: str, date_column: str = "sale_date"
) -> DataFrame:
    """Read sales over JDBC with the ``read_sales`` schema. Each action re-queries the database."""
    schema = StructType(
        [SALES_SCHEMA[name] for name in EXTRACT_COLUMNS if name != "sale_date"]
    )
    sales = source.read(
        spark, table, schema.add(date_column, DATE), date_column, "cust_id", "price"
    )
    return _with_source_timestamp(sales.withColumnRenamed(date_column, "sale_date"))


def count_rows_by_poster(sales: DataFrame) -> DataFrame:
    """Count rows per ``poster_content``, including null, as ``sale_rows``."""
    return sales.groupBy("poster_content").agg(count("*").alias("sale_rows"))


def extract_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sales. Rows that differ only in email or quantity are duplicates."""
    return read_sales(spark, data_dir).distinct()


def stage_extract_in_database(
    spark: SparkSession,
    source: Database,
    sales_table: str,
    target: Database,
    staging_table: str,
) -> DataFrame:
    """Copy deduplicated sales from ``source`` to a staging table in ``target`` and read it back.

    ``copies`` is the number of source rows per sale. An existing staging table is overwritten.
    """
    sales = read_database_sales(spark, source, sales_table)
    extract = sales.groupBy(sales.columns).agg(count("*").alias("copies"))
    target.replace(staging_table, extract)
    return target.read(
        spark, staging_table, extract.schema, "source_timestamp", "cust_id", "price"
    )
