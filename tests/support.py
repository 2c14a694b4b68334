"""Helpers for building small test tables and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lobbycard.model import TABLE_SCHEMAS
from lobbycard.operators.measured import BROADCAST_SETTING
from lobbycard.operators.rows import create_literal_df
from lobbycard.session import using_settings

NO_BROADCAST = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SITE = "https://catalogue.test"


def session_with(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def frame(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_literal_df(spark, list(rows), schema)


def write_part(data_dir, table, rows, part=0):
    """Write dict rows as one Parquet part file of a table. Missing columns are null."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table])
    )
    pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")


def write_data_dir(data_dir, files=1, **tables):
    """Write the given tables to a data directory and return its path. Other tables are empty."""
    for table in TABLE_SCHEMAS:
        for part in range(files):
            write_part(data_dir, table, tables.get(table, [])[part::files], part)
    return str(data_dir)


def read_dicts(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a sorted list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=nulls_least)


def nulls_least(values):
    return [(value is not None, value) for value in values]


def assert_same_rows(actual, expected):
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _approx_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_scans(spark, log_dir):
    """Yield a counter that, on exit, holds the number of rows read from files per scan location.

    The counts come from a Spark event log written to a new directory for this block only.
    """
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    scan_counts = Counter()
    log_dir.mkdir()
    event_log_conf = jvm.SparkConf().set("spark.eventLog.compress", "false")
    event_log_conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        event_log_conf,
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            yield scan_counts
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = list(map(json.loads, (log_dir / "events").read_bytes().splitlines()))

    scan_locations = {}
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        for metric in node["metrics"]:
            if (
                "ReadSchema" in node["metadata"]
                and metric["name"] == "number of output rows"
            ):
                scan_locations[metric["accumulatorId"]] = node["metadata"]["Location"]
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            for update in event["Task Info"]["Accumulables"]:
                if update["ID"] in scan_locations:
                    scan_counts[scan_locations[update["ID"]]] += int(update["Update"])


def count_scanned_rows(scan_counts, path):
    return sum(
        row_count for location, row_count in scan_counts.items() if path in location
    )


def count_shuffled_rows(log_dir):
    """Return the number of shuffle records written by a completed ``counting_scans`` block."""
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def page_url(page_number, series=1):
    return f"{SITE}/series/{series}/ships/?page={page_number}"


def film_url(film_id):
    return f"{SITE}/films/{film_id}/"


def make_response(url, body, status=200):
    text = body if isinstance(body, str) else json.dumps(body)
    return {"url": url, "status": status, "body": text}


def make_ship(name, *film_ids):
    return {"name": name, "films": [film_url(film_id) for film_id in film_ids]}


def make_page(page_number, next_page, *ships, series=1):
    next_url = next_page and page_url(next_page, series)
    return make_response(
        page_url(page_number, series), {"next": next_url, "results": ships}
    )


def make_film(film_id, title, release_date):
    return make_response(
        film_url(film_id), {"title": title, "release_date": release_date}
    )
