"""Write a stream to a store with exactly-once semantics for each micro-batch.

A run resumes where the previous run on the same store stopped, even after a failure. Watermarks
are not used because rows can arrive months late and must not be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from lobbycard.files import exists, scratch_step
from lobbycard.operators.measured import WriteResult, stash
from lobbycard.session import using_settings
from lobbycard.sources.store import Revision, Store

_LAST_BATCH_KEY = "last_stream_batch"
_STATE_STORE = "spark.sql.streaming.stateStore"
# State never expires, so keep it on disk and checkpoint changelogs instead of full snapshots.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a stream.

    ``batch_bytes`` limits the micro-batch size, which bounds reprocessing after a restart. If
    ``every_seconds`` is set, the stream polls for new files until stopped. Otherwise it processes
    the available files and terminates.
    """

    batch_bytes: int = 64 * 1024**3
    every_seconds: int | None = None


AVAILABLE_NOW = TriggerConfig()


@dataclass(frozen=True)
class Changes:
    """Changes to publish for one micro-batch. Fields map to the arguments of ``Store.publish``."""

    tables: dict[str, DataFrame | WriteResult | Revision] = field(default_factory=dict)
    append: dict[str, DataFrame | WriteResult] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)

    def __or__(self, other: "Changes") -> "Changes":
        return Changes(
            self.tables | other.tables,
            self.append | other.append,
            self.marks | other.marks,
        )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if and only if its first and last batch timestamps match.
    """
    batch_times_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(stream_df.columns)
        .agg(F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
    )
    return batch_times_df.filter(col("_first") == col("_last")).select(
        stream_df.columns
    )


def materialize_batch(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Write a stateful micro-batch to Parquet and read it back in a regular session.

    This keeps downstream steps from re-running the stateful operator and lets them use adaptive
    query execution, which is disabled in the streaming session.
    """
    return spark.read.schema(batch_df.schema).parquet(stash(batch_df).path)


def run_stream(
    store: Store,
    stream_df: DataFrame,
    handler: Callable[[DataFrame], Changes],
    trigger: TriggerConfig,
) -> None:
    """Process each micro-batch with ``handler`` and publish its changes with the batch ID.

    Spark replays the last batch on restart. A batch whose ID is already published is not applied
    again, so a store must not be shared between streams.
    """
    spark = store.spark
    checkpoint = f"{store.root}/checkpoint"
    if store.mark(_LAST_BATCH_KEY) is not None and not exists(spark, checkpoint):
        raise ValueError(
            f"{checkpoint} is gone, so new batches would be taken for published ones"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.mark(_LAST_BATCH_KEY, -1):
            # A replayed batch must still execute so that the state store includes its rows.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_step(spark):
            changes = handler(batch_df)
            marks = {**changes.marks, _LAST_BATCH_KEY: batch_id}
            store.publish(changes.tables, append=changes.append, marks=marks)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    if trigger.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.every_seconds} seconds")
    defaults = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with using_settings(spark, defaults):
        query = writer.start(checkpointLocation=checkpoint)
    try:
        query.awaitTermination()
    finally:
        query.stop()
