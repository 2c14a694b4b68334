import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc

from lobbycard.operators.ordering import (
    forward_fill,
    number_rows,
    number_runs,
    top_per_group,
)
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    frame,
    get_executed_plan,
    session_with,
)


@pytest.fixture
def many_ranges(spark):
    return session_with(spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "13"})


def test_rows_are_numbered_across_range_partitions(many_ranges):
    numbered_df = number_rows(many_ranges.range(200), [desc("id")], "position")
    assert_same_rows(numbered_df, [(value, 200 - value) for value in range(200)])


def test_runs_continue_across_range_partitions(many_ranges):
    rng = random.Random(2)
    values_by_key = {
        "steady": [None] * 90,
        "flapping": [1, None] * 45,
        "mixed": [rng.choice([1, 1, 1, 2, None]) for _ in range(120)],
        "single": [1],
    }
    expected = [
        (key, position, value, run_number)
        for key, values in values_by_key.items()
        for run_number, (_, run) in enumerate(
            groupby(enumerate(values), lambda item: item[1]), 1
        )
        for position, value in run
    ]
    input_df = frame(
        many_ranges, "key string, at int, value int", [row[:3] for row in expected]
    )
    assert_same_rows(number_runs(input_df, ["key"], ["at"], ["value"], "run"), expected)


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(10).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert_same_rows(top_df, [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)])


def test_forward_fill_spans_all_null_partitions(many_ranges):
    rows = [
        (key, step, step if step % 70 == 5 else None)
        for key in "ab"
        for step in range(200)
    ]
    input_df = frame(many_ranges, "key string, step int, value int", rows)
    filled_df = forward_fill(input_df, ["key"], ["step"], "value", "last")
    expected = [(*row, max(range(5, row[1], 70), default=None)) for row in rows]
    assert_same_rows(filled_df, expected)
