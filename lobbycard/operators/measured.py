"""DataFrame size tracking. Data that grows with the input is broadcast only if measured as small."""

from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lobbycard.files import create_scratch_folder
from lobbycard.operators.rows import create_literal_df
from lobbycard.session import run_concurrently, using_settings

BROADCAST_SETTING = "spark.lobbycard.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# For large tables of short, repetitive values, where size matters more than compression time.
DENSE_CODEC = "zstd"
# A write task sorts its rows, and may spill, unless it is allowed more concurrent file writers
# than it has output partitions.
_UNSORTED_SPLIT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class Measured:
    """A DataFrame and an upper bound on its uncompressed size in bytes."""

    frame: DataFrame
    size: int

    @property
    def broadcastable(self) -> bool:
        """Whether the size is within the session's broadcast threshold."""
        threshold = self.frame.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.size <= int(threshold)

    def reshape(self, frame: DataFrame) -> "Measured":
        """Reuse the size bound for a filtered, projected or renamed version of this DataFrame."""
        return Measured(frame, self.size)

    def derive(self, frame: DataFrame, growth: int = 1) -> "Measured":
        """Bound the size of a derived DataFrame at most ``growth`` times as large as this one.

        It stays lazy if that bound is within the broadcast threshold; otherwise it is materialized
        and measured.
        """
        bounded = Measured(frame, self.size * growth)
        return bounded if bounded.broadcastable else stash(frame)


@dataclass(frozen=True)
class WriteResult(Measured):
    """A DataFrame read back from Parquet, with the metrics collected during the write."""

    path: str
    rows: int
    metrics: dict[str, Any] = field(default_factory=dict)


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"12L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            ["16L", *(_bytes_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type)]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _bytes_sql("_item", data_type.elementType)
        return f"24L + coalesce(aggregate({expr}, 0L, (_sum, _item) -> _sum + {element_size_sql}), 0L)"
    if isinstance(data_type, MapType):
        return _bytes_sql(f"to_json({expr})", StringType())
    return "8L"


def _total_bytes(frame: DataFrame) -> Column:
    row_size_sql = " + ".join(
        ["8L", *(_bytes_sql(f"`{f.name}`", f.dataType) for f in frame.schema)]
    )
    return F.expr(f"coalesce(sum({row_size_sql}), 0L)")


def measure(frame: DataFrame) -> Measured:
    """Compute the size of a DataFrame that is cheap to rescan, such as a stored table."""
    return Measured(frame, frame.agg(_total_bytes(frame)).first()[0])


def _write(
    frame: DataFrame,
    path: str,
    codec: str | None,
    metrics: dict[str, Column],
    folder_per: str | None = None,
) -> dict[str, Any]:
    observation = Observation()
    metric_exprs = {"_size": _total_bytes(frame), "_rows": count("*"), **metrics}
    observed = frame.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    observed.write.parquet(path, partitionBy=folder_per, compression=codec)
    return observation.get


def _read_back(frame: DataFrame, path: str, row_count: int) -> DataFrame:
    spark = frame.sparkSession
    schema = frame.schema.toNullable()
    return (
        spark.read.schema(schema).parquet(path)
        if row_count
        else create_literal_df(spark, [], schema)
    )


def write_measured(
    frame: DataFrame, path: str, codec: str | None = None, **metrics: Column
) -> WriteResult:
    """Write a DataFrame to a new directory, computing its size and ``metrics`` in the same pass."""
    stats = _write(frame, path, codec, metrics)
    size = stats.pop("_size")
    row_count = stats.pop("_rows")
    return WriteResult(_read_back(frame, path, row_count), size, path, row_count, stats)


def write_partitioned(
    frame: DataFrame, path: str, partition_col: str, codec: str | None = None
) -> WriteResult:
    """Write a DataFrame partitioned by ``partition_col`` so filters on it can prune partitions."""
    stats = _write(frame, path, codec, {}, folder_per=partition_col)
    return WriteResult(
        _read_back(frame, path, stats["_rows"]), stats["_size"], path, stats["_rows"]
    )


def write_split(
    frame: DataFrame, path: str, flag_col: str, codec: str | None = None
) -> tuple[WriteResult, WriteResult]:
    """Write the true and false partitions of the non-null ``flag_col`` in a single pass."""
    with using_settings(frame.sparkSession, _UNSORTED_SPLIT_SETTINGS):
        stats = _write(
            frame, path, codec, {"flagged": count_if(flag_col)}, folder_per=flag_col
        )

    def read_partition(value: str, row_count: int) -> WriteResult:
        partition_path = f"{path}/{flag_col}={value}"
        return WriteResult(
            _read_back(frame.drop(flag_col), partition_path, row_count),
            stats["_size"],
            partition_path,
            row_count,
        )

    return read_partition("true", stats["flagged"]), read_partition(
        "false", stats["_rows"] - stats["flagged"]
    )


def stash(frame: DataFrame, codec: str | None = None, **metrics: Column) -> WriteResult:
    """Materialize a DataFrame in the shared scratch directory and measure its size.

    Like a reliable checkpoint, this truncates the lineage and survives executor loss.
    """
    return write_measured(
        frame, create_scratch_folder(frame.sparkSession, "stash").path, codec, **metrics
    )


def stash_concurrently(*frames: DataFrame) -> list[WriteResult]:
    """Materialize independent DataFrames concurrently with ``stash``."""
    return run_concurrently(
        frames[0].sparkSession, *(partial(stash, frame) for frame in frames)
    )
