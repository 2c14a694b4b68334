"""Streaming jobs that monitor the crawler's fetch log and point-of-sale entries.

Each job returns its table when the stream ends. Results do not depend on arrival order or
micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, isnull, lit

from lobbycard.functions.dates import parse_date, utc_day, utc_hour
from lobbycard.functions.numbers import sum_or_zero
from lobbycard.model import QUARANTINED_FILMS
from lobbycard.operators.measured import stash
from lobbycard.operators.rows import greatest_per_key, union_by_name
from lobbycard.plans.catalogue import filter_usable_films
from lobbycard.schemas import DATE, DOUBLE, TIMESTAMP, INT, LONG, STRING, build_schema
from lobbycard.sources.responses import decode_films, is_film_url, is_usable, url_kind
from lobbycard.sources.store import Store
from lobbycard.sources.tables import stream_table
from lobbycard.streaming.runner import (
    AVAILABLE_NOW,
    Changes,
    TriggerConfig,
    deduplicate_stream,
    run_stream,
)
from lobbycard.streaming.running import RunningTable, with_keys_of

# An entry is late if it is received more than this many days after the sale date.
ON_TIME_DAYS = 1

_HEALTH_COUNTS = ("requests", "unanswered", "bad_status")
_INTAKE_COUNTS = ("entries", "redeliveries", "undated", "late_entries")


def _aggregate_latest_films(rows: DataFrame) -> DataFrame:
    order_cols = ["fetched_at", "fetch_id", "film_name", "release_date"]
    return greatest_per_key(rows, ["film_url"], order_cols)


def _aggregate_health(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("hour_start", "kind")
    counts_df = grouped.agg(*(sum_or_zero(name).alias(name) for name in _HEALTH_COUNTS))
    return counts_df.withColumn(
        "failure_rate", expr("(unanswered + bad_status) / requests")
    )


def _aggregate_intake(rows: DataFrame) -> DataFrame:
    return rows.groupBy("received_day").agg(
        *(sum_or_zero(name).alias(name) for name in _INTAKE_COUNTS),
        F.max("max_delay_days").alias("max_delay_days"),
    )


LATEST_FILMS = RunningTable(
    "films",
    build_schema(
        film_url=STRING,
        film_name=STRING,
        release_date=DATE,
        fetched_at=TIMESTAMP,
        fetch_id=LONG,
    ),
    _aggregate_latest_films,
    partial(with_keys_of, keys=["film_url"]),
)
RESPONSE_HEALTH = RunningTable(
    "response_health",
    build_schema(
        hour_start=TIMESTAMP,
        kind=STRING,
        **dict.fromkeys(_HEALTH_COUNTS, LONG),
        failure_rate=DOUBLE,
    ),
    _aggregate_health,
)
ENTRY_INTAKE = RunningTable(
    "entry_intake",
    build_schema(
        received_day=DATE, **dict.fromkeys(_INTAKE_COUNTS, LONG), max_delay_days=INT
    ),
    _aggregate_intake,
)


def stream_film_catalogue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each film's latest usable title and release date, and quarantine unusable responses."""
    store = Store(spark, store_dir)
    LATEST_FILMS.create_in(store)

    def process_batch(responses_df: DataFrame) -> Changes:
        films_df = stash(decode_films(responses_df)).frame
        quarantined_df = films_df.filter(~is_usable()).drop("film_name", "release_date")
        film_changes = LATEST_FILMS.add(
            store, _aggregate_latest_films(filter_usable_films(films_df))
        )
        return film_changes | Changes(append={QUARANTINED_FILMS: quarantined_df})

    fetch_log_df = stream_table(
        spark, data_dir, "fetch_log", batch_bytes=pace.batch_bytes
    )
    run_stream(store, fetch_log_df.filter(is_film_url()), process_batch, pace)
    return store.read(LATEST_FILMS.name)


def stream_response_health(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track catalogue request and failure counts per UTC hour and URL kind (page or film)."""
    store = Store(spark, store_dir)
    RESPONSE_HEALTH.create_in(store)
    columns = ("fetch_id", "fetched_at", "url", "status")
    fetch_log_df = stream_table(
        spark, data_dir, "fetch_log", *columns, batch_bytes=pace.batch_bytes
    )
    requests_df = fetch_log_df.select(
        "fetch_id",
        utc_hour("fetched_at").alias("hour_start"),
        url_kind().alias("kind"),
        "status",
    )
    increments_df = deduplicate_stream(requests_df).withColumns(
        {
            "requests": lit(1),
            "unanswered": isnull("status").cast("int"),
            "bad_status": (col("status") != 200).cast("int"),
        }
    )
    run_stream(
        store,
        increments_df,
        lambda rows: RESPONSE_HEALTH.add(store, _aggregate_health(rows)),
        pace,
    )
    return store.read(RESPONSE_HEALTH.name)


def stream_entry_intake(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track counts of redelivered, undated and late sale entries per UTC day of arrival."""
    store = Store(spark, store_dir)
    ENTRY_INTAKE.create_in(store)
    columns = ("entry_id", "received_at", "sale_date")
    raw_df = stream_table(
        spark, data_dir, "sale_entries", *columns, batch_bytes=pace.batch_bytes
    )
    received_day = utc_day("received_at")
    deliveries_df = raw_df.select(
        "entry_id",
        received_day.alias("received_day"),
        datediff(received_day, parse_date("sale_date")).alias("delay"),
    )
    # Redeliveries are deliveries minus distinct entries: add 1 per delivery, subtract 1 per entry.
    entries_df = deduplicate_stream(deliveries_df).select(
        "received_day",
        lit(1).alias("entries"),
        lit(-1).alias("redeliveries"),
        isnull("delay").cast("int").alias("undated"),
        (col("delay") > ON_TIME_DAYS).cast("int").alias("late_entries"),
        col("delay").alias("max_delay_days"),
    )
    increments_df = union_by_name(
        entries_df, deliveries_df.select("received_day", lit(1).alias("redeliveries"))
    )
    run_stream(
        store,
        increments_df,
        lambda rows: ENTRY_INTAKE.add(store, _aggregate_intake(rows)),
        pace,
    )
    return store.read(ENTRY_INTAKE.name)
