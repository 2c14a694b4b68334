from collections import defaultdict
from itertools import accumulate

import pytest

from lobbycard.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, session_with


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_boundaries_stay_within_tolerance_on_skewed_data(spark):
    session = session_with(spark, {"spark.sql.shuffle.partitions": "20"})
    rows = [
        (n, "é" * (n % 40) + str(n % 2000) if n % 3 else "hot" * 20)
        for n in range(9000)
    ]
    sharded_df = shard_documents(documents(session, rows), 8, tolerance=0.002)
    shards = group_by_shard(sharded_df)
    sizes = [
        sum(len(row.text.encode()) + 1 for row in shards[shard]) for shard in range(8)
    ]
    for i, cumulative_bytes in enumerate(accumulate(sizes), 1):
        assert abs(cumulative_bytes - sum(sizes) * i / 8) <= 0.002 * sum(sizes) / 8 + 1

    plan = get_executed_plan(sharded_df.select("*"))
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "rows", [[], [(1, "a")], [*EDGE_CASE_ROWS, (5, LONG_TEXT)], [(None, None)] * 50]
)
@pytest.mark.parametrize("shards", [1, 16])
def test_assigns_each_edge_case_row_exactly_one_slot(spark, rows, shards):
    sharded_df = shard_documents(
        with_conflicting_columns(documents(spark, rows)), shards
    )
    by_shard = group_by_shard(sharded_df)
    assert by_shard.keys() <= set(range(shards))
    actual = [
        (row.doc_id, row.text, row.key, row["a.b"])
        for shard in by_shard.values()
        for row in shard
    ]
    assert_same_rows(actual, [(*row, "mine", "mine") for row in rows])


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100)]
    write_shards(documents(spark, rows), str(tmp_path / "out"), 3)
    assert len(list((tmp_path / "out").glob("shard=*"))) == 3
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text"), rows
    )
