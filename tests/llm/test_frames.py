import pyarrow as pa
from pyspark.sql.functions import col, expr, lit, repeat

from lobbycard.llm.frames import (
    count_at_most,
    literal_array,
    map_slabs_to_column,
    with_struct_fields,
)
from tests.support import get_executed_plan, to_sorted_rows


def test_udf_receives_bounded_batches_and_is_evaluated_once(spark):
    def get_batch_sizes(texts):
        return pa.array([len(texts)] * len(texts))

    texts_df = spark.range(0, 100, 1, 1).select(repeat(lit("x"), 1000).alias("text"))
    sizes_df = texts_df.withColumn(
        "size", map_slabs_to_column(get_batch_sizes, "long", "text", slab_bytes=5000)
    )
    filtered_df = sizes_df.filter("size <= 5")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert filtered_df.count() == 100


def test_with_struct_fields_overwrites_matching_columns_and_preserves_others(spark):
    df = spark.range(1).selectExpr(
        "1 AS Score", "2 AS `a.b`", "3 AS added", "4 AS given"
    )
    result_df = with_struct_fields(df, expr("struct(Score + 10 AS score, 12 AS more)"))
    assert result_df.first().asDict() == {
        "score": 11,
        "a.b": 2,
        "added": 3,
        "given": 4,
        "more": 12,
    }


def test_binary_search_matches_linear_count(spark):
    for size in (0, 1, 7, 8):
        values = [2 * (i // 2) for i in range(size)]
        count_col = count_at_most(literal_array(values, "long"), col("id"), size)
        expected = [
            (bound, sum(value <= bound for value in values)) for bound in range(-1, 9)
        ]
        assert to_sorted_rows(spark.range(-1, 9).select("id", count_col)) == expected
