"""DataFrame checks for database constraints that Parquet does not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from lobbycard.functions.dates import parse_date
from lobbycard.functions.numbers import is_number_text, parse_number
from lobbycard.functions.text import exceeds_width


@dataclass(frozen=True)
class Constraint:
    """A column constraint. ``fault`` is the violated rule's name, or null if the row is valid."""

    column: str
    fault: Column


def required(column: str) -> Constraint:
    """The column must not be null."""
    return Constraint(column, when(isnull(column), "required"))


def within_width(column: str, width: int) -> Constraint:
    """The column must fit ``varchar(width)``."""
    return Constraint(column, when(exceeds_width(column, width), "too_wide"))


def valid_date(column: str) -> Constraint:
    """The column must be null or a valid date in ``yyyy-MM-dd`` format."""
    return Constraint(
        column, when(isnotnull(column) & parse_date(column).isNull(), "bad_date")
    )


def valid_number(column: str, data_type: NumericType) -> Constraint:
    """The column must be null or a plain numeric string that fits ``data_type``."""
    text = col(column)
    violation = when(~is_number_text(text, data_type), "bad_number").when(
        text.isNotNull() & parse_number(text, data_type).isNull(), "out_of_range"
    )
    return Constraint(column, violation)


def violates_constraints(constraints: Sequence[Constraint]) -> Column:
    """Return a boolean column that is true if the row violates any constraint."""
    return coalesce(*(constraint.fault for constraint in constraints)).isNotNull()


def split_by_validity(
    df: DataFrame, constraints: Sequence[Constraint]
) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and invalid rows with a ``faults`` array of (column_name, rule)."""
    checks = (
        struct(
            lit(constraint.column).alias("column_name"), constraint.fault.alias("rule")
        )
        for constraint in constraints
    )
    violations = F.filter(array(*checks), lambda check: check["rule"].isNotNull())
    is_invalid = violates_constraints(constraints)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "faults", violations
    )


def find_violations(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Return each invalid row once per violation, with the ``column_name`` and ``rule``."""
    _, invalid_df = split_by_validity(df, constraints)
    return invalid_df.select(*df.columns, inline("faults"))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate or null-containing primary keys with ``row_count`` and ``has_null``."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    flagged = key_counts.withColumn("has_null", reduce(or_, map(isnull, keys)))
    return flagged.filter((col("row_count") > 1) | col("has_null"))
