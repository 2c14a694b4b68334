"""Read tables from a data directory, always with an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lobbycard.model import TABLE_SCHEMAS

# By default, Spark ignores new files that are over a week older than the latest one it has seen.
# Moved or restored files keep their modification time, so effectively disable the age limit.
_MAX_FILE_AGE = "3650000d"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def _get_table_schema(name: str, columns: Sequence[str]) -> StructType:
    schema = TABLE_SCHEMAS[name]
    return StructType([schema[column] for column in columns]) if columns else schema


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table, optionally restricted to the given columns.

    Other columns are pruned from the read schema, so downstream steps cannot access them.
    """
    return spark.read.schema(_get_table_schema(name, columns)).parquet(
        table_path(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str, batch_bytes: int
) -> DataFrame:
    """Like ``read_table``, but stream the files in micro-batches of about ``batch_bytes``."""
    reader = spark.readStream.schema(_get_table_schema(name, columns))
    # The streaming file source rejects a single-file path, but a glob can match a file or directory.
    path_glob = table_path(data_dir, f"{{{name}}}")
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    ).parquet(path_glob)
