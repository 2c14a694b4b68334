"""Repair jobs for previously loaded data. Each is idempotent and publishes a single release."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    sha2,
    when,
)

from lobbycard.functions.dates import parse_day_first_date
from lobbycard.functions.text import fold_address
from lobbycard.model import (
    DEFAULT_LOAD_DATE,
    DIMENSION,
    SALE_ORDER_COLUMNS,
    WAREHOUSE,
    WAREHOUSE_KEY,
    WAREHOUSE_SCHEMA,
)
from lobbycard.operators.joins import lookup_join, pack_key, unpack_key
from lobbycard.operators.measured import Measured, stash
from lobbycard.operators.merge import CORRECTED, propagate_attributes
from lobbycard.operators.places import ROW_LOCATION, with_row_location
from lobbycard.operators.rows import greatest_per_key, union_by_name
from lobbycard.plans.audits import read_customer_emails
from lobbycard.plans.catalogue import read_films, filter_usable_films
from lobbycard.plans.fetch_log import logged_films
from lobbycard.plans.warehouse import open_store, write_changes
from lobbycard.sources.store import project_columns


def compact_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate the warehouse, returning the top-ranked row per key with its ``removed_rows``."""
    store = open_store(spark, data_dir, store_dir)
    order_by = (*SALE_ORDER_COLUMNS, "load_date", "date_filmed")
    removed_count = count("*") - 1
    deduplicated = greatest_per_key(
        store.read(WAREHOUSE), WAREHOUSE_KEY, order_by, removed_rows=removed_count
    )
    written = store.write(
        deduplicated.select(*WAREHOUSE_SCHEMA.names, "removed_rows"), WAREHOUSE
    )
    store.publish({WAREHOUSE: project_columns(written, WAREHOUSE_SCHEMA.names)})
    return written.frame


def find_renamed_titles(history: DataFrame, current: Measured) -> DataFrame:
    """Map each former ``film_name`` to its ``new_name``, given usable logged and current films.

    Titles that are still in use or that map to multiple new titles are excluded.
    """
    current_titles = current.reshape(
        current.frame.select("film_url", col("film_name").alias("new_name"))
    )
    mappings = lookup_join(
        history.select("film_url", "film_name"), current_titles, ["film_url"]
    )
    # Map each title still in use to itself, so that the filter below excludes it.
    identity_mappings = current.frame.select(
        "film_name", col("film_name").alias("new_name")
    )
    titles = union_by_name(mappings, identity_mappings).groupBy("film_name")
    titles = titles.agg(
        F.min("new_name").alias("new_name"), F.max("new_name").alias("other")
    )
    is_unambiguous_rename = (col("new_name") == col("other")) & (
        col("new_name") != col("film_name")
    )
    return titles.filter(is_unambiguous_rename).drop("other")


def retitle_warehouse_films(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Update warehouse rows from a film's former title to its current one.

    Loads key films by title, so a renamed film ends up with rows under both titles. A row is
    dropped instead of updated if its purchase already exists under the current title.
    """
    store = open_store(spark, data_dir, store_dir)
    warehouse = store.read(WAREHOUSE)
    history = filter_usable_films(logged_films(spark, data_dir))
    renames = stash(find_renamed_titles(history, stash(read_films(spark, data_dir))))
    new_names = renames.derive(
        renames.frame.selectExpr("new_name AS film_name").distinct()
    )
    existing_keys = lookup_join(
        warehouse.select(*WAREHOUSE_KEY), new_names, ["film_name"], "semi"
    )
    existing_keys = stash(pack_key(existing_keys.distinct(), WAREHOUSE_KEY))

    title_locations = (
        with_row_location(warehouse).select("film_name", ROW_LOCATION).distinct()
    )
    stale_files = store.files_at(
        WAREHOUSE, title_locations.join(renames.frame, "film_name", "semi")
    )
    affected = store.read_files(WAREHOUSE, stale_files)
    retitled = lookup_join(affected, renames, ["film_name"]).withColumns(
        {"film_name": col("new_name"), "load_date": lit(load_date)}
    )
    updated = unpack_key(
        lookup_join(pack_key(retitled, WAREHOUSE_KEY), existing_keys, ["_key"], "anti")
    )
    unchanged = lookup_join(affected, renames, ["film_name"], "anti")
    written = store.write(
        union_by_name(unchanged, updated).select(WAREHOUSE_SCHEMA.names), WAREHOUSE
    )
    store.publish({WAREHOUSE: store.revised(WAREHOUSE, stale_files, written)})
    return store.read(WAREHOUSE)


def repair_swapped_dates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Fix dimension dates that were misparsed as year-day-month and return the corrections.

    A date is left unchanged if it matches the release date of any film with that title.
    """
    store = open_store(spark, data_dir, store_dir, DIMENSION)
    dimension = store.read(DIMENSION)
    # Deduplicate by title and release date so that no title can skew the join.
    releases = (
        read_films(spark, data_dir).select("film_name", "release_date").distinct()
    )
    release_date = col("release_date")
    stored_date = col("date_filmed")
    is_swapped = parse_day_first_date(release_date.cast("string")) == stored_date
    corrections = stash(
        releases.join(dimension, "film_name")
        .groupBy("film_name", stored_date.alias("stored_date"))
        .agg(
            F.max(when(is_swapped, release_date)).alias("true_date"),
            bool_or(release_date == stored_date).alias("confirmed"),
        )
        .filter(isnotnull("true_date") & ~col("confirmed"))
        .drop("confirmed")
    )
    date_updates = corrections.reshape(
        corrections.frame.withColumnRenamed("true_date", "date_filmed")
    )
    repaired = propagate_attributes(dimension, date_updates, "film_name", "date_filmed")
    store.publish({DIMENSION: write_changes(store, DIMENSION, repaired, load_date)})
    return corrections.frame


def scrub_leaked_emails(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    load_date: date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Null out warehouse ``sales_rep`` and ``promo_code`` values that match a customer's email.

    The extract never reads the email column, but point-of-sale systems also write addresses to
    these columns. Only their hashes are written to scratch space. Earlier releases still contain
    the addresses until the owner deletes those releases.
    """
    store = open_store(spark, data_dir, store_dir)
    free_text_columns = ("sales_rep", "promo_code")
    value = explode(array(*free_text_columns)).alias("value")
    values = (
        with_row_location(store.read(WAREHOUSE))
        .select(ROW_LOCATION, value)
        .dropna()
        .distinct()
    )
    email_matches = values.withColumn("address", fold_address("value")).join(
        read_customer_emails(spark, data_dir), "address", "semi"
    )
    leaks = stash(
        email_matches.selectExpr(
            ROW_LOCATION, "sha2(value, 256) AS digest", "true AS leaked"
        )
    )
    digests = leaks.derive(leaks.frame.drop(ROW_LOCATION).distinct())

    stale_files = store.files_at(WAREHOUSE, leaks.frame)
    affected = store.read_files(WAREHOUSE, stale_files)
    df = affected.withColumn(CORRECTED, lit(False))
    for column in free_text_columns:
        digest = sha2(column, 256).alias("digest")
        df = lookup_join(
            df.select("*", digest),
            digests,
            ["digest"],
            "left",
            keys_like=affected.select(digest),
        )
        is_clean = isnull("leaked")
        updates = {
            column: when(is_clean, col(column)),
            CORRECTED: col(CORRECTED) | ~is_clean,
        }
        df = df.withColumns(updates).drop("digest", "leaked")
    written = write_changes(store, WAREHOUSE, df, load_date)
    store.publish({WAREHOUSE: store.revised(WAREHOUSE, stale_files, written)})
    return store.read(WAREHOUSE)
