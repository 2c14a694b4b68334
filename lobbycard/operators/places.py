"""Row location tracking, so that an update rewrites only the affected files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct, substring_index, xxhash64

ROW_LOCATION = "_place"
_ROWS_PER_BLOCK = 1_000_000


def hash_file_path(path: Column) -> Column:
    """Return a compact file ID by hashing the file name and its parent directory name."""
    return xxhash64(substring_index(path, "/", -2)).alias("file")


def with_row_location(df: DataFrame) -> DataFrame:
    """Add each row's location (file ID and block index) to a DataFrame read directly from Parquet.

    A location holds a bounded number of rows, so including it in a join key prevents hot keys. A
    DataFrame with no input files, such as an empty table, has a single location.
    """
    if not df.inputFiles():
        return df.withColumn(ROW_LOCATION, expr("struct(0L AS file, 0L AS block)"))
    block = expr(f"_metadata.row_index div {_ROWS_PER_BLOCK} AS block")
    return df.withColumn(
        ROW_LOCATION, struct(hash_file_path(col("_metadata.file_path")), block)
    )
