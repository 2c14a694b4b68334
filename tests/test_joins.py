import random
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, spark_partition_id, struct

from lobbycard.operators.joins import fan_out_join, lookup_join
from lobbycard.operators.measured import BROADCAST_SETTING, measure, stash
from lobbycard.operators.sieve import prefilter_by_keys
from lobbycard.operators.wildcards import null_aware_anti_join
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    frame,
    get_executed_plan,
    session_with,
)


@pytest.mark.parametrize("how", ["inner", "left", "full", "semi", "anti"])
def test_lookup_join_matches_native_join(either_spark, how):
    skewed_rows = (
        [("hot", 0)] * 40 + [(None, 0)] * 30 + [("lonely", n) for n in range(30)]
    )
    facts_df = frame(
        either_spark,
        "key string, fact int",
        [*skewed_rows, ("a", 1), ("a", 2), ("b", 3)],
    )
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        ("hot", 2),
        (None, 3),
        ("a", 4),
        ("z", 5),
        ("z", 5),
    ]
    lookup_df = frame(either_spark, "key string, detail int", lookup_rows)
    joined_df = lookup_join(facts_df, measure(lookup_df), ["key"], how)
    expected_df = facts_df.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df, expected_df)


@pytest.mark.parametrize(
    "hot_fact", ["id", "0L"], ids=["different rows", "exact copies"]
)
def test_lookup_join_spreads_skewed_key_across_partitions(spark, hot_fact):
    session = session_with(
        spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "16"}
    )
    facts_df = session.range(48_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", f"if(id % 3 = 0, {hot_fact}, id) AS fact"
    )
    joined_df = lookup_join(
        facts_df, measure(session.range(48_000).toDF("key")), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 48_000
    assert max(partition_sizes) < 48_000 / 6


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_fan_out_join_matches_native_join(either_spark, how):
    fact_keys = ["both"] * 20 + ["side", "side", "plain", "lonely", None]
    lookup_keys = ["both"] * 9 + ["side"] * 9 + ["spare"] * 9 + [None] * 9 + ["plain"]
    facts_df = frame(either_spark, "fact int, key string", enumerate(fact_keys))
    lookup_df = frame(either_spark, "detail int, key string", enumerate(lookup_keys))
    assert_same_rows(
        fan_out_join(facts_df, measure(lookup_df), ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_fan_out_join_spreads_skewed_lookup_key_across_partitions(spark):
    session = session_with(
        spark, {**NO_BROADCAST, "spark.sql.shuffle.partitions": "16"}
    )
    lookup_df = session.range(48_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = fan_out_join(
        session.range(48_000).toDF("key"), measure(lookup_df), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 48_000
    assert max(partition_sizes) < 48_000 / 6


def test_prefilter_keeps_all_matches_with_few_false_positives(shuffling_spark):
    facts_df = shuffling_spark.range(50_000).selectExpr(
        "id", "nullif(id % 3, 0) AS other"
    )
    lookup_df = facts_df.filter("id % 10 = 0").withColumn("id", col("id").cast("int"))
    candidates_df = prefilter_by_keys(
        facts_df, measure(lookup_df), ["id", "other"], also=col("id") == 7
    )
    assert candidates_df.filter("id % 10 = 0 OR id = 7").count() == 5001
    assert candidates_df.count() < 6500


@pytest.mark.parametrize("how", ["inner", "left", "full", "anti"])
def test_lookup_join_with_prefilter_and_dedup_matches_native_join(either_spark, how):
    facts_df = either_spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 101, 7)) AS key",
        "if(id % 4 = 0, null, id % 5) AS buyer",
        "id AS version",
    )
    lookup_df = either_spark.range(80).selectExpr("id % 40 * 3 AS key", "id AS label")
    joined_df = lookup_join(
        facts_df,
        measure(lookup_df),
        ["key"],
        how,
        sieved=True,
        one_per=["key", "buyer"],
    )
    latest_df = facts_df.groupBy("key", "buyer").agg(F.max("version").alias("version"))
    assert_same_rows(joined_df, latest_df.join(lookup_df, "key", how))


def test_lookup_table_is_broadcast_only_within_threshold(spark):
    session = session_with(spark, {BROADCAST_SETTING: "5000"})
    facts_df = session.range(10)
    small_lookup, large_lookup = (
        stash(facts_df.withColumn("text", lit("x" * size))) for size in (10, 1000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(facts_df, small_lookup, ["id"])
    )
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(facts_df, large_lookup, ["id"])
    )


def test_size_estimate_includes_nested_strings(spark):
    text = lit("x" * 1000)
    nested_df = spark.range(2).select(
        array(struct(array(text, text).alias("films"))).alias("a")
    )
    assert 4000 < measure(nested_df).size < 5000


def test_mismatched_join_key_types_raise_type_error(either_spark):
    lookup = measure(frame(either_spark, "id int", [(1,)]))
    with pytest.raises(TypeError):
        lookup_join(either_spark.range(3), lookup, ["id"])


@pytest.mark.parametrize("held_count", [0, 1, 3])
def test_null_aware_anti_join_matches_sql_not_in(either_spark, held_count):
    all_keys = list(product([1, 2, None], repeat=3))
    schema = "a int, b int, c int"
    left_df = frame(either_spark, schema, all_keys * 2)
    right_df = frame(
        either_spark, schema, random.Random(held_count).sample(all_keys, held_count)
    )
    query = "SELECT * FROM {rows} WHERE (a, b, c) NOT IN (SELECT * FROM {held})"
    unmatched_df = null_aware_anti_join(left_df, right_df, ["a", "b", "c"])
    assert "NestedLoop" not in get_executed_plan(unmatched_df)
    assert_same_rows(unmatched_df, either_spark.sql(query, rows=left_df, held=right_df))


@pytest.mark.parametrize(
    ("held", "passing"), [([], [None, 1, 2]), ([1], [2]), ([1, None], [])]
)
def test_null_aware_anti_join_on_single_column(spark, held, passing):
    left_df = frame(spark, "a int", zip([None, 1, 2]))
    assert_same_rows(
        null_aware_anti_join(left_df, frame(spark, "a int", zip(held)), ["a"]),
        zip(passing),
    )
