"""Table access and shared load steps for the warehouse and the film dimension."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from lobbycard import files
from lobbycard.errors import LoadRejectedError
from lobbycard.model import (
    DIMENSION,
    PURCHASE_KEY,
    SALE_VALUE_COLUMNS,
    SALES_SCHEMA,
    SOURCE,
    STAGING,
    WAREHOUSE,
    WAREHOUSE_KEY,
    WAREHOUSE_SCHEMA,
)
from lobbycard.operators.constraints import find_key_violations
from lobbycard.operators.measured import Measured, WriteResult
from lobbycard.operators.merge import (
    CHANGE_FLAGS,
    MergeRules,
    Update,
    apply_updates,
    flag_affected_rows,
    merge_into_empty,
    plan_merge,
    stamp_changed_rows,
    upsert_attributes,
)
from lobbycard.operators.places import ROW_LOCATION, with_row_location
from lobbycard.operators.rows import conform_to_schema, union_by_name
from lobbycard.session import run_concurrently
from lobbycard.sources.store import Revision, Store, project_columns
from lobbycard.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

WAREHOUSE_RULES = MergeRules(
    key=WAREHOUSE_KEY,
    nullable=PURCHASE_KEY,
    version="source_timestamp",
    values=SALE_VALUE_COLUMNS,
    owner="film_name",
    attribute="date_filmed",
    bundle=PURCHASE_KEY,
)

# Maps each store table to the data directory table that seeds it.
_SEED_TABLES = {WAREHOUSE: "film_sales", DIMENSION: "film_dim"}

# Load steps, in order. A ``ProgressCallback`` is called after each one completes.
STAGED = "staged"
WRITTEN = "written"
PUBLISHED = "published"
ProgressCallback = Callable[[str], None]


def log_progress(step: str) -> None:
    """Log a completed load step. This is the default ``ProgressCallback``."""
    log.info("load step done: %s", step)


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, table: str = WAREHOUSE
) -> Store:
    """Open a store, creating its warehouse or dimension ``table`` if it does not exist.

    A new table is seeded from the corresponding table in the data directory, if there is one.
    """
    store = Store(spark, store_dir)
    seed_path = table_path(data_dir, _SEED_TABLES[table])
    store.create_if_absent(
        table, WAREHOUSE_SCHEMA, [seed_path] if files.exists(spark, seed_path) else []
    )
    return store


def read_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None, table: str = WAREHOUSE
) -> DataFrame:
    """Read the store's published ``table`` for reporting, falling back to the data directory."""
    if store_dir and (store := Store(spark, store_dir)).exists(table):
        return store.read(table)
    if store_dir:
        log.warning("%s has no %s, so the data folder's is read", store_dir, table)
    return read_table(spark, data_dir, _SEED_TABLES[table])


def bootstrap(store: Store, seed_sales_df: DataFrame) -> list[str]:
    """Create the source and warehouse tables if missing, and seed the source if it is empty.

    Idempotent: a non-empty table is never modified. Returns the names of the tables created.
    """
    schemas = {SOURCE: SALES_SCHEMA, WAREHOUSE: WAREHOUSE_SCHEMA}
    created = [
        name for name, schema in schemas.items() if store.create_if_absent(name, schema)
    ]
    if store.read(SOURCE).isEmpty():
        store.publish({SOURCE: conform_to_schema(seed_sales_df, SALES_SCHEMA)})
    return created


def fail_on_problems(store: Store, problems_df: DataFrame) -> None:
    """Write validation failures (subject, problem) to the store and raise if there are any."""
    report = store.write(problems_df, "problems")
    if report.rows:
        raise LoadRejectedError(report.frame, report.rows, report.path)


@contextmanager
def reporting_refusal(strict: bool) -> Iterator[None]:
    """Log a rejected load. Re-raise if ``strict``, otherwise continue with the unchanged table."""
    try:
        yield
    except LoadRejectedError as error:
        log.error("%s", error)
        if strict:
            raise


def _write_with_load_date(
    store: Store, table: str, changed: DataFrame, load_date: date, *working: Column
) -> WriteResult:
    flags = [flag for flag in CHANGE_FLAGS if flag in changed.columns]
    output_df = stamp_changed_rows(changed, "load_date", load_date).select(
        *WAREHOUSE_SCHEMA.names, *flags, *working
    )
    result = store.write(output_df, table, **{flag: count_if(flag) for flag in flags})
    log.info("%d rows of %s written: %s", result.rows, table, result.metrics)
    return result


def write_changes(
    store: Store, table: str, changed: DataFrame, load_date: date
) -> WriteResult:
    """Write the rows, setting ``load_date`` on flagged ones. ``metrics`` counts rows per flag."""
    return project_columns(
        _write_with_load_date(store, table, changed, load_date), WAREHOUSE_SCHEMA.names
    )


def write_updates(
    store: Store,
    updates: Sequence[Update],
    load_date: date,
    inserts: Sequence[DataFrame] = (),
    working: Sequence[Column] = (),
) -> Revision:
    """Rewrite only the warehouse files affected by the updates, and add the inserts.

    The output also contains the change flags and ``working`` columns, which readers do not see.
    If the updates are too large to broadcast, only potentially affected rows are shuffled. The rest
    are copied directly to new files, included in the revision's ``paths`` but not in ``written``.
    """

    def write_revision(target_df: DataFrame) -> Revision:
        merged_df = union_by_name(apply_updates(target_df, updates), *inserts)
        result = _write_with_load_date(store, WAREHOUSE, merged_df, load_date, *working)
        return store.revised(WAREHOUSE, stale_files, result)

    locations_df = union_by_name(
        *(update.offers.frame.select(ROW_LOCATION) for update in updates)
    )
    stale_files = store.files_at(WAREHOUSE, locations_df)
    existing_df = with_row_location(store.read_files(WAREHOUSE, stale_files))
    if not stale_files or all(update.offers.broadcastable for update in updates):
        return write_revision(existing_df)
    flagged_df = flag_affected_rows(existing_df, updates, files.SET_ASIDE)
    with store.setting_aside(flagged_df, WAREHOUSE) as (affected, unaffected):
        paths, result = write_revision(affected.frame)
    return Revision([*paths, unaffected.path] if unaffected.rows else paths, result)


def write_merged(
    store: Store, batch: Measured, load_date: date, *working: Column
) -> Revision:
    """Merge a deduplicated batch into the warehouse and write the changes without publishing."""
    with files.scratch_step(store.spark):
        if not store.paths(WAREHOUSE) and not working:
            merged_df = merge_into_empty(batch, WAREHOUSE_RULES).withColumn(
                "load_date", lit(None)
            )
            return store.revised(
                WAREHOUSE, [], write_changes(store, WAREHOUSE, merged_df, load_date)
            )
        inserts_df, updates = plan_merge(
            with_row_location(store.read(WAREHOUSE)), batch, WAREHOUSE_RULES
        )
        return write_updates(store, updates, load_date, [inserts_df], working)


def load_batch(
    store: Store,
    batch: DataFrame,
    load_date: date,
    replace: Mapping[str, DataFrame] | None = None,
    append: Mapping[str, DataFrame] | None = None,
    on_progress: ProgressCallback = log_progress,
) -> None:
    """Stage a batch with one row per key, merge it into the warehouse, and drop the staging table.

    Tables to ``replace`` or ``append`` to, such as rejects, are published with the new warehouse.
    """
    with store.staged(STAGING, batch) as staged:
        on_progress(STAGED)
        revision, replacements, appends = run_concurrently(
            store.spark,
            partial(write_merged, store, staged, load_date),
            partial(store.write_all, replace or {}),
            partial(store.write_all, append or {}),
        )
        on_progress(WRITTEN)
        store.publish({WAREHOUSE: revision, **replacements}, append=appends)
        on_progress(PUBLISHED)


def load_titles(
    store: Store, titles_df: DataFrame, load_date: date, append: Mapping[str, DataFrame]
) -> None:
    """Stage one row (film_name, date_filmed) per title and upsert them into the film dimension.

    The load is rejected if the result would violate the dimension's primary key.
    """
    with store.staged(STAGING, titles_df) as staged:
        upserted_df = upsert_attributes(
            store.read(DIMENSION), staged, "film_name", "date_filmed"
        )
        dimension, appends = run_concurrently(
            store.spark,
            partial(write_changes, store, DIMENSION, upserted_df, load_date),
            partial(store.write_all, append),
        )
        violations_df = find_key_violations(dimension.frame, ["film_name"])
        fail_on_problems(
            store,
            violations_df.selectExpr("film_name AS subject", "'bad_key' AS problem"),
        )
        store.publish({DIMENSION: dimension}, append=appends)
