"""Ordered window operations that avoid processing an entire group in one task.

A window sends all rows with the same partition key to one task. Here the rows are range-partitioned
by sort order instead. Each range is numbered independently, then offset by the preceding ranges.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lag,
    last,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from lobbycard.operators.measured import stash
from lobbycard.operators.rows import create_literal_df
from lobbycard.schemas import INT, LONG, build_schema


def _partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Spark resamples range boundaries on every evaluation, so materialize to keep them stable.
    return stash(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    ).frame


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number ordered by ``order_by``."""
    partitioned = _partition_by_range(df, order_by)
    # Collects only one count per shuffle partition.
    counts = dict(sorted(partitioned.groupBy("_range").count().collect()))
    offset_rows = zip(counts, accumulate(counts.values(), initial=0))
    offsets = create_literal_df(
        df.sparkSession, list(offset_rows), build_schema(_range=INT, _shift=LONG)
    )
    local_row_number = row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    numbered = partitioned.withColumn(output_col, local_row_number).join(
        broadcast(offsets), "_range"
    )
    return numbered.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number the runs of consecutive rows with equal ``value_cols``, from 1 within each key.

    Keys must be non-null, and ``order_by`` must be unique within a key. Value comparison is
    null-safe. Returning to an earlier value starts a new run.
    """
    partitioned = _partition_by_range(df, [*keys, *order_by]).withColumn(
        "_value", struct(*value_cols)
    )
    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    is_run_start = ~col("_value").eqNullSafe(lag("_value").over(local_window))
    local_runs = partitioned.withColumn("_starts", is_run_start).withColumn(
        output_col, count_if("_starts").over(local_window)
    )

    boundaries = local_runs.groupBy("_range", *keys).agg(
        min_by("_value", output_col).alias("_first"),
        max_by("_value", output_col).alias("_last"),
        F.max(output_col).alias("_runs"),
    )
    # One row per range, so this window is small even for the hottest key.
    key_window = Window.partitionBy(*keys).orderBy("_range")
    boundaries = boundaries.withColumn(
        "_continues", col("_first").eqNullSafe(lag("_last").over(key_window))
    )
    offset = (
        F.sum("_runs").over(key_window)
        - col("_runs")
        - count_if("_continues").over(key_window)
    )
    offsets = boundaries.select("_range", *keys, offset.alias("_shift"))
    numbered = local_runs.join(offsets, ["_range", *keys])
    return numbered.select(
        *df.columns, (col(output_col) + col("_shift")).alias(output_col)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so each task shuffles
    at most ``limit`` rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` from the preceding rows with the same key, or null.

    Keys must be non-null. Rows that tie in ``order_by`` stay in the same partition, so it should
    distinguish the rows of a hot key. A descending order gives a backward fill instead.
    """
    partitioned = _partition_by_range(df, [*keys, *order_by])
    preceding_rows = (Window.unboundedPreceding, -1)
    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    locally_filled = partitioned.withColumns(
        {
            "_carried": last(value_col, True).over(
                local_window.rowsBetween(*preceding_rows)
            ),
            "_place": when(col(value_col).isNotNull(), row_number().over(local_window)),
        }
    )
    boundaries = locally_filled.groupBy("_range", *keys).agg(
        max_by(value_col, "_place").alias("_last")
    )
    key_window = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(*preceding_rows)
    )
    previous_values = boundaries.select(
        "_range", *keys, last("_last", True).over(key_window).alias("_handed")
    )
    joined = locally_filled.join(previous_values, ["_range", *keys])
    return joined.select(*df.columns, coalesce("_carried", "_handed").alias(output_col))
