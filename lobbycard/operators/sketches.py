"""Single-pass approximate aggregations using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# This many counters keeps the estimation error below 0.04 percent of the row count.
_MAX_TRACKED_ITEMS = 10_000
# Merge sketches in two stages so that no task has to read one from every input partition.
_MERGE_GROUPS = 256


def find_heavy_hitters(df: DataFrame, item: Column, min_share: float) -> DataFrame:
    """Return the non-null items estimated to make up at least ``min_share`` of non-null rows.

    Columns: ``item``, its count ``estimate``, and the exact ``total`` of non-null rows. Only
    sketches are shuffled, never the input rows.
    """
    top_k = min(int(1 / min_share) + 1, _MAX_TRACKED_ITEMS)
    sketches = (
        df.select(item.alias("item"))
        .filter(col("item").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(item, {_MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that an empty input, which has no sketch to merge, yields no rows.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    return merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (item, estimate)", "total"
    ).filter(col("estimate") >= col("total") * min_share)
