"""Spark helpers shared by the corpus operators."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    get,
    lit,
    min_by,
    split,
    to_json,
    when,
    xxhash64,
)

from lobbycard.files import create_scratch_folder, scratch_step
from lobbycard.llm.arrays import lengths_to_offsets, list_lengths, mark_run_starts
from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import Measured, WriteResult, stash, write_measured
from lobbycard.session import using_settings

# Tasks process Arrow batches in slices (slabs) of about this many bytes of text. Memory usage then
# depends on the longest document rather than on batch or partition size.
SLAB_BYTES = 1 << 19
_BYTES_PER_ROW = 128
# Settings for steps that end by writing a table, so shuffle files can be cleaned up immediately.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, _BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in (pa.string(), pa.large_string()):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        elif pa.types.is_list(column.type):
            sizes += list_lengths(column)
    return sizes


def _iter_slabs(
    batches: Iterable[pa.RecordBatch], slab_bytes: int
) -> Iterator[list[pa.Array]]:
    for batch in batches:
        slab_starts = np.flatnonzero(
            mark_run_starts(
                lengths_to_offsets(_estimate_row_sizes(batch))[:-1] // slab_bytes
            )
        )
        for start, stop in pairwise([*slab_starts, batch.num_rows]):
            yield batch[start:stop].columns
    # The worker process outlives the task and would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_slabs_to_column(
    func: Callable[..., pa.Array],
    return_type: str,
    *inputs: Column | str,
    slab_bytes: int = SLAB_BYTES,
) -> Column:
    """Apply ``func`` to slabs of the input columns, producing a column of type ``return_type``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for slab in _iter_slabs(
            map(pa.RecordBatch.from_struct_array, batches), slab_bytes
        ):
            yield func(*slab)

    columns = (col(column) if isinstance(column, str) else column for column in inputs)
    input_struct = F.struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()(input_struct)


def map_slabs_to_rows(
    rows: DataFrame, func: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``func`` to the columns of each slab. It returns output rows as a dict of arrays."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slab in _iter_slabs(batches, SLAB_BYTES):
            yield pa.record_batch(func(*slab))

    return rows.mapInArrow(process_batches, schema)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid column name collisions."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def row_key() -> Column:
    """Build a document join key that also distinguishes rows with a null or duplicate ``doc_id``."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias(
        "row_key"
    )


def _quoted_col(name: str, prefix: str = "") -> Column:
    return col(f"{prefix}`{name.replace('`', '``')}`")


def nest_columns(rows: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest the input columns in a struct named ``given`` and select ``extra_cols`` alongside it."""
    return rows.select(
        F.struct(*map(_quoted_col, rows.columns)).alias("given"), *extra_cols
    )


def unnest_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse ``nest_columns`` and add ``results``, replacing columns with the same names."""
    original_cols = [
        _quoted_col(name, "given.") for name in rows.schema["given"].dataType.names
    ]
    columns = dict(
        zip(map(str.lower, rows.schema["given"].dataType.names), original_cols)
    )
    columns.update({name: result.alias(name) for name, result in results.items()})
    return rows.select(*columns.values())


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns with the same names."""
    nested_df = nest_columns(rows, struct.alias("added"))
    names = nested_df.schema["added"].dataType.names
    return unnest_columns(nested_df, **{name: col("added")[name] for name in names})


def literal_array(values: Sequence[int | str], element_type: str) -> Column:
    """Build an array of numbers or comma-free strings from a single literal, regardless of length."""
    string_array = split(lit(",".join(map(str, values))), ",") if values else array()
    return string_array.cast(f"array<{element_type}>")


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search.

    ``max_length`` is an upper bound on the array length. Returns 0 for a null value.
    """
    strides = literal_array(
        [1 << bit for bit in reversed(range(max_length.bit_length()))], "int"
    )

    def advance(count: Column, stride: Column) -> Column:
        can_advance = get(sorted_array, count + stride - 1) <= value
        return when(can_advance, count + stride).otherwise(count)

    return aggregate(strides, lit(0), advance)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stash_without_broadcast(rows: DataFrame) -> Measured:
    """Materialize a join side that scales with the corpus text, ensuring it is never broadcast."""
    return Measured(stash(rows).frame, sys.maxsize)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> WriteResult:
    """Run a multi-step job, write its result to the shared folder and discard intermediate data."""
    output_path = create_scratch_folder(spark, "result").path
    with scratch_step(spark), using_settings(spark, STEP_SETTINGS):
        return write_measured(compute(), output_path)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``keep_flags`` (row_key, kept), which has one entry per input row.

    At most one of the rows with the same id and text is kept: the one whose JSON form sorts first.
    """
    flags_by_key = keep_flags.groupBy("row_key").agg(
        F.max("kept").alias("one"), F.min("kept").alias("all")
    )
    keys_to_filter = stash(
        flags_by_key.filter("NOT all").drop("all"), tied=count_if("one")
    )
    flagged_df = lookup_join(
        nest_columns(docs, row_key()), keys_to_filter, ["row_key"], "left"
    )
    result_df = flagged_df.filter("one IS NULL").select("given")
    if keys_to_filter.metrics["tied"]:
        first_row = min_by("given", to_json("given")).alias("given")
        result_df = result_df.union(
            flagged_df.filter("one").groupBy("row_key").agg(first_row).select("given")
        )
    return unnest_columns(result_df)
