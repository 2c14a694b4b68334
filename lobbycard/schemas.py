"""A short way to write schemas that needs no running session, unlike a DDL string."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """A schema of nullable columns, in the order given."""
    return StructType([StructField(name, kind) for name, kind in columns.items()])
