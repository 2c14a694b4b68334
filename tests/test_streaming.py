"""Tests that streaming output is independent of input arrival patterns and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from lobbycard.plans.sales_sql import DISTINCT_SALES_SQL
from lobbycard.sources.store import Store
from lobbycard.streaming.monitors import ENTRY_INTAKE, stream_entry_intake
from lobbycard.streaming.runner import TriggerConfig
from tests.support import (
    to_sorted_rows,
    write_data_dir,
    write_part,
)

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


def test_stream_rejects_store_copied_without_checkpoint(spark, small_dir, tmp_path):
    stream_entry_intake(spark, small_dir, str(tmp_path / "store"))
    shutil.copytree(tmp_path / "store/releases", tmp_path / "copy/releases")
    with pytest.raises(ValueError, match="checkpoint is gone"):
        stream_entry_intake(spark, small_dir, str(tmp_path / "copy"))


def test_running_stream_ingests_new_files(spark, tmp_path):
    session = spark.newSession()
    store_root = str(tmp_path / "store")
    entry = {"entry_id": 1, "received_at": datetime(2024, 11, 1, 12)}
    data_dir = write_data_dir(tmp_path / "data", sale_entries=[entry])
    staging_dir = tmp_path / "arriving"
    write_part(staging_dir, "sale_entries", [entry], part=1)

    def wait_for_deliveries(expected_count):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not stream_future.done():
            store = Store(spark, store_root)
            if store.paths(ENTRY_INTAKE.name):
                if (
                    store.read(ENTRY_INTAKE.name).first().redeliveries
                    == expected_count - 1
                ):
                    return
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            stream_entry_intake,
            session,
            data_dir,
            store_root,
            TriggerConfig(every_seconds=1),
        )
        try:
            wait_for_deliveries(1)
            new_file = "sale_entries.parquet/part-1.parquet"
            (tmp_path / "data" / new_file).hardlink_to(staging_dir / new_file)
            wait_for_deliveries(2)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert to_sorted_rows(stream_future.result().select("entries", "redeliveries")) == [
        (1, 1)
    ]
