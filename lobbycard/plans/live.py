"""Loads that run directly against the live sales database and catalogue service."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lobbycard.files import scratch_step
from lobbycard.model import DIMENSION, WAREHOUSE, WAREHOUSE_SCHEMA, COLUMN_WIDTHS
from lobbycard.operators.measured import stash
from lobbycard.plans.crawl import crawl_catalogue
from lobbycard.plans.loads import run_dimension_load, run_sales_load
from lobbycard.plans.sales import read_database_sales
from lobbycard.schemas import build_schema
from lobbycard.sources.jdbc import Database, table_definition
from lobbycard.sources.store import Store
from lobbycard.sources.web import Service


@dataclass(frozen=True)
class LiveSystems:
    """Sales and catalogue sources. ``first_pages`` holds the seed ``url`` of each page series."""

    database: Database
    sales_table: str
    service: Service
    first_pages: DataFrame
    date_column: str = "sale_date"

    def sales(self, spark: SparkSession) -> DataFrame:
        """Read sales from the database, excluding the email and quantity columns."""
        return read_database_sales(
            spark, self.database, self.sales_table, self.date_column
        )


def load_live_sales(store: Store, systems: LiveSystems, load_date: date) -> DataFrame:
    """Extract sales, crawl the catalogue, run the sales load and return the warehouse."""
    with scratch_step(store.spark):
        # Read the database once so that validation and the load use the same snapshot.
        sales = stash(systems.sales(store.spark)).frame
        crawl = crawl_catalogue(store, systems.service, systems.first_pages, sales)
        run_sales_load(store, sales, crawl, load_date)
    return store.read(WAREHOUSE)


def load_live_dimension(
    store: Store, systems: LiveSystems, load_date: date
) -> DataFrame:
    """Extract poster names, crawl the catalogue, then load and return the dimension."""
    with scratch_step(store.spark):
        posters = stash(
            systems.sales(store.spark).select("poster_content").distinct()
        ).frame
        crawl = crawl_catalogue(store, systems.service, systems.first_pages, posters)
        run_dimension_load(store, posters, crawl, load_date)
    return store.read(DIMENSION)


def import_table(
    store: Store,
    name: str,
    database: Database,
    table: str,
    date_column: str = "load_date",
) -> None:
    """Bootstrap the store's warehouse or dimension from an existing database table.

    ``date_column`` names the database's load date column. A non-empty table is never overwritten.
    """
    if store.paths(name):
        raise ValueError(f"the store's {name} has rows already")
    db_columns = [
        date_column if column == "load_date" else column
        for column in WAREHOUSE_SCHEMA.names
    ]
    schema = build_schema(
        **{
            column: field.dataType
            for column, field in zip(db_columns, WAREHOUSE_SCHEMA)
        }
    )
    df = database.read(store.spark, table, schema, "date_filmed", "cust_id")
    store.publish({name: df.toDF(*WAREHOUSE_SCHEMA.names)})


def export_table(
    store: Store,
    name: str,
    database: Database,
    table: str,
    date_column: str = "load_date",
) -> None:
    """Atomically export the store's warehouse or dimension to a database table.

    ``date_column`` names the database's load date column. A missing table is created with the
    declared column widths and a NOT NULL ``film_name``, which is the dimension's primary key.
    """
    df = store.read(name).withColumnRenamed("load_date", date_column)
    primary_key = ["film_name"] if name == DIMENSION else []
    database.deliver(
        table,
        df,
        table_definition(df.schema, COLUMN_WIDTHS, ["film_name"], primary_key),
    )
