"""Tests for the tables that jobs persist in addition to the rows they return."""

from datetime import date

from pyspark.sql.functions import lit
from lobbycard.model import (
    DEFAULT_LOAD_DATE,
    DIMENSION,
    QUARANTINED_ENTRIES,
    WAREHOUSE,
)
from lobbycard.plans import audits, entries, repairs
from lobbycard.plans.sales import extract_sales
from lobbycard.sources.store import Store
from lobbycard.sources.tables import read_table
from tests.support import assert_same_rows, to_sorted_rows


def test_each_entry_is_admitted_or_quarantined_once_without_email(
    spark, awkward_dir, tmp_path
):
    admitted_df = entries.admit_sale_entries(spark, awkward_dir, str(tmp_path))
    quarantined_df = Store(spark, str(tmp_path)).read(QUARANTINED_ENTRIES)
    assert "email" not in admitted_df.columns + quarantined_df.columns
    all_ids_df = read_table(spark, awkward_dir, "sale_entries", "entry_id").distinct()
    assert_same_rows(
        admitted_df.select("entry_id").union(quarantined_df.select("entry_id")),
        all_ids_df,
    )


def test_compaction_is_published_and_idempotent(spark, awkward_dir, tmp_path):
    first_run_df = repairs.compact_warehouse(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        Store(spark, str(tmp_path)).read(WAREHOUSE), first_run_df.drop("removed_rows")
    )
    second_run_df = repairs.compact_warehouse(spark, awkward_dir, str(tmp_path))
    assert_same_rows(second_run_df, first_run_df.withColumn("removed_rows", lit(0)))


def test_repair_updates_date_and_load_date_only_for_swapped_dates(
    spark, awkward_dir, tmp_path
):
    repairs.repair_swapped_dates(spark, awkward_dir, str(tmp_path))
    before_df = read_table(spark, awkward_dir, "film_dim")
    after_df = Store(spark, str(tmp_path)).read(DIMENSION)
    changed_df = after_df.exceptAll(before_df).select(
        "film_name", "date_filmed", "load_date"
    )
    assert to_sorted_rows(changed_df) == [("Tide", date(1977, 5, 4), DEFAULT_LOAD_DATE)]
    assert after_df.count() == before_df.count()


def test_scrubbing_removes_leaked_emails_from_warehouse_only(
    spark, awkward_dir, tmp_path
):
    def find_tables_with_leaks():
        audit_df = audits.email_leak_audit(spark, awkward_dir, str(tmp_path))
        return {row.table_name for row in audit_df.collect() if row.leaked_rows}

    tables_before_scrub = find_tables_with_leaks()
    repairs.scrub_leaked_emails(spark, awkward_dir, str(tmp_path))
    assert tables_before_scrub >= {"film_sales", "staged_sales"}
    assert find_tables_with_leaks() == tables_before_scrub - {"film_sales"}
