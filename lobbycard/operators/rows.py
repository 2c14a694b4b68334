"""Helpers for creating, conforming, combining and deduplicating DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline_outer, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_to_schema(
    rows: DataFrame, schema: StructType, **overrides: Column
) -> DataFrame:
    """Select and cast columns to match the names, order and types in ``schema``.

    Expressions in ``overrides`` take precedence over input columns. Missing columns are null.
    """
    column_exprs = {**{name: col(name) for name in rows.columns}, **overrides}
    return rows.select(
        *(
            column_exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's greatest row, plus per-key ``aggregates``.

    Null keys are grouped together, and nulls sort lowest. Using an aggregation instead of a window
    lets each task reduce a hot key to one row before the shuffle.
    """
    # This aggregation is sort-based. A leading hash lets Spark compare numbers instead of strings.
    grouped = rows.groupBy(xxhash64(*keys), *keys)
    aggregated = grouped.agg(
        F.max(struct(*order_by)).alias("_greatest"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return aggregated.select(*keys, "_greatest.*", *aggregates)


def distinct_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct rows partitioned by ``keys``, so a join on them needs no second shuffle.

    A key may have any number of duplicates, but its distinct rows must fit in memory.
    """
    values = struct(*rows.drop(*keys).columns)
    aggregated = rows.groupBy(*keys).agg(collect_set(values).alias("_others"))
    return aggregated.select(*keys, inline_outer("_others"))


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job report, without a Python worker."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
