from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lobbycard.model import SALE_ORDER_COLUMNS, WAREHOUSE_KEY, WAREHOUSE_SCHEMA
from lobbycard.operators.measured import stash
from lobbycard.operators.merge import (
    CHANGE_FLAGS,
    apply_updates,
    plan_merge,
    deduplicate_batch,
    stamp_changed_rows,
)
from lobbycard.operators.places import with_row_location
from lobbycard.operators.rows import union_by_name
from lobbycard.plans.shared_sql import VALID_FEED_CTE
from lobbycard.plans.warehouse import WAREHOUSE_RULES
from lobbycard.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    frame,
    nulls_least,
    read_dicts,
    run_sql,
)

TODAY = date(2025, 1, 15)


def get_column_values(row, columns):
    return tuple(row[column] for column in columns)


def as_tuples(rows):
    return [get_column_values(row, WAREHOUSE_SCHEMA.names) for row in rows]


def differ(one, other):
    return None not in (one, other) and one != other


def merge(target_df, batch, rules):
    inserts, updates = plan_merge(with_row_location(target_df), batch, rules)
    return union_by_name(
        apply_updates(with_row_location(target_df), updates), inserts
    ).fillna(False)


def reference_merge(warehouse, rows, load_date):
    """Return the merged warehouse and the counts of inserts, overwrites and film date updates."""
    sorted_rows = sorted(
        rows, key=lambda row: nulls_least(get_column_values(row, SALE_ORDER_COLUMNS))
    )
    latest_by_key = {get_column_values(row, WAREHOUSE_KEY): row for row in sorted_rows}
    film_dates = dict(
        sorted(
            (get_column_values(row, ("film_name", "date_filmed")) for row in rows),
            key=nulls_least,
        )
    )
    existing_keys = [get_column_values(row, WAREHOUSE_KEY) for row in warehouse]
    merged_rows = [
        {**row, "date_filmed": film_dates[row["film_name"]], "load_date": load_date}
        for key, row in latest_by_key.items()
        if all(any(map(differ, key, existing_key)) for existing_key in existing_keys)
    ]
    insert_count = len(merged_rows)
    overwrite_count = 0
    date_update_count = 0
    for key, row in zip(existing_keys, warehouse):
        source_row = row if None in key else latest_by_key.get(key, row)
        if differ(row["source_timestamp"], source_row["source_timestamp"]):
            row = {
                **row,
                **{name: source_row[name] for name in SALE_ORDER_COLUMNS},
                "load_date": load_date,
            }
            overwrite_count += 1
        if differ(row["date_filmed"], film_dates.get(row["film_name"])):
            row = {
                **row,
                "date_filmed": film_dates[row["film_name"]],
                "load_date": load_date,
            }
            date_update_count += 1
        merged_rows.append(row)
    return merged_rows, (insert_count, overwrite_count, date_update_count)


def reference_replay(data_dir, strict):
    """Replay the staged batches in date order and return the final warehouse and the load log."""
    warehouse = read_dicts(data_dir, "film_sales")
    load_log = []
    valid_rows = run_sql(data_dir, f"WITH {VALID_FEED_CTE} FROM used").to_pylist()
    batch_sizes = Counter(
        row["staged_on"] for row in read_dicts(data_dir, "staged_sales")
    )
    for load_date, batch_size in sorted(batch_sizes.items()):
        rows = [row for row in valid_rows if row["staged_on"] == load_date]
        if len(rows) == batch_size or not strict:
            warehouse, change_counts = reference_merge(warehouse, rows, load_date)
            load_log.append(
                (
                    load_date,
                    batch_size,
                    batch_size - len(rows),
                    *change_counts,
                    len(warehouse),
                )
            )
    return as_tuples(warehouse), load_log


DATE_STRATEGY = st.sampled_from([None, date(2020, 1, 1), date(2021, 1, 1)])
ROWS_STRATEGY = st.lists(
    st.fixed_dictionaries(
        {
            "film_name": st.sampled_from("ab"),
            "date_filmed": DATE_STRATEGY,
            "poster_content": st.sampled_from(["p", "q", None]),
            "price": st.sampled_from([None, Decimal(1), Decimal(-1)]),
            "sales_rep": st.sampled_from([None, "", "r"]),
            "promo_code": st.sampled_from([None, "tv"]),
            "load_date": DATE_STRATEGY,
            "cust_id": st.sampled_from([1, 2, None]),
            "source_timestamp": DATE_STRATEGY,
        }
    ),
    min_size=4,
    max_size=16,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(warehouse=ROWS_STRATEGY, rows=ROWS_STRATEGY)
def test_merge_matches_reference(spark, warehouse, rows):
    batch = stash(
        deduplicate_batch(
            frame(spark, WAREHOUSE_SCHEMA, as_tuples(rows)), WAREHOUSE_RULES
        )
    )
    merged_df = merge(
        frame(spark, WAREHOUSE_SCHEMA, as_tuples(warehouse)), batch, WAREHOUSE_RULES
    )
    actual = stamp_changed_rows(merged_df, "load_date", TODAY).collect()
    expected, change_counts = reference_merge(warehouse, rows, TODAY)
    assert_same_rows(as_tuples(actual), as_tuples(expected))
    assert (
        tuple(sum(row[flag] for row in actual) for flag in CHANGE_FLAGS)
        == change_counts
    )


def test_small_batch_merge_with_prefiltered_target_matches_reference(
    shuffling_spark, awkward_dir
):
    warehouse = read_dicts(awkward_dir, "film_sales")
    valid_rows_sql = (
        f"WITH {VALID_FEED_CTE} SELECT *, NULL AS load_date FROM used ORDER BY ALL"
    )
    rows = run_sql(awkward_dir, valid_rows_sql).to_pylist()[::4]
    staged_df = frame(shuffling_spark, WAREHOUSE_SCHEMA, as_tuples(rows))
    target_df = read_table(shuffling_spark, awkward_dir, "film_sales")
    merged_df = merge(
        target_df, stash(deduplicate_batch(staged_df, WAREHOUSE_RULES)), WAREHOUSE_RULES
    )
    actual = stamp_changed_rows(merged_df, "load_date", TODAY).collect()
    assert_same_rows(
        as_tuples(actual), as_tuples(reference_merge(warehouse, rows, TODAY)[0])
    )


def make_sale(cust_id, day=1, **overrides):
    """Build a synthetic sale usable as either a staging row or a warehouse row."""
    name_fields = {
        "film_name": "Tide",
        "ship_names": "Heron",
        "poster_content": "Heron",
    }
    date_fields = {
        "source_timestamp": date(2024, 1, 1),
        "staged_on": date(2025, 1, day),
    }
    return {**name_fields, **date_fields, "cust_id": cust_id, **overrides}
