from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lobbycard import files
from lobbycard.errors import PublishConflictError
from lobbycard.model import SALES_SCHEMA, SOURCE, WAREHOUSE, WAREHOUSE_SCHEMA
from lobbycard.operators.measured import stash, stash_concurrently
from lobbycard.plans.warehouse import bootstrap
from lobbycard.schemas import LONG, build_schema
from lobbycard.sources.store import Store
from lobbycard.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: Store(spark, str(tmp_path / "a store"))


def test_written_rows_are_invisible_until_published(spark, reopen):
    store = reopen()
    store.publish({"t": spark.range(1)})
    snapshot_df = reopen().read("t")
    written = store.write(spark.range(5), "t")
    assert reopen().read("t").count() == 1
    assert store.unused_folders() == [written.path]
    store.publish({"t": written}, marks={"done": 5})
    assert (reopen().read("t").count(), reopen().mark("done"), snapshot_df.count()) == (
        5,
        5,
        1,
    )


def test_publish_is_atomic_when_one_write_fails(spark, reopen):
    failing_df = spark.range(1).select(raise_error("stop").cast("int").alias("id"))
    with pytest.raises(PySparkException):
        reopen().publish({"good": spark.range(1), "bad": failing_df})
    assert not reopen().exists("good")


def test_append_preserves_seed_files(spark, reopen, tmp_path):
    seed_dir = tmp_path / "start"
    spark.range(3).write.parquet(str(seed_dir))
    seed_files = sorted(seed_dir.iterdir())
    assert reopen().create_if_absent("t", build_schema(id=LONG), [str(seed_dir)])
    reopen().publish(append={"t": spark.range(2)})
    assert reopen().read("t").count() == 5
    reopen().publish(drop=["t"])
    assert sorted(seed_dir.iterdir()) == seed_files


def test_append_rejects_mismatched_columns(spark, reopen):
    reopen().publish({"t": spark.range(1)})
    with pytest.raises(ValueError, match="columns"):
        reopen().publish(append={"t": spark.range(1).toDF("other")})


def test_stale_writer_raises_publish_conflict(reopen):
    first_writer, stale_writer = reopen(), reopen()
    first_writer.publish(marks={"by": "one"})
    with pytest.raises(PublishConflictError):
        stale_writer.publish(marks={"by": "other"})
    assert reopen().mark("by") == "one"


def test_store_opens_at_latest_release(reopen):
    for expected_release in range(20):
        assert reopen().release == expected_release
        reopen().publish()


def test_staging_replaces_stale_table_but_deletes_only_its_own_files(spark, reopen):
    with pytest.raises(InterruptedError), reopen().staged(
        "s", spark.range(9)
    ) as stale_staging:
        raise InterruptedError
    assert reopen().read("s").count() == 9
    with reopen().staged("s", spark.range(2)) as current_staging:
        assert reopen().read("s").count() == 2
    assert not reopen().exists("s") and not files.exists(spark, current_staging.path)
    assert reopen().unused_folders() == [stale_staging.path]


def test_bootstrap_seeds_source_only_when_empty(spark, reopen, small_dir):
    seed_df = read_table(spark, small_dir, "poster_sales")
    assert bootstrap(reopen(), seed_df.limit(0)) == [SOURCE, WAREHOUSE]
    assert reopen().read(SOURCE).schema == SALES_SCHEMA
    assert bootstrap(reopen(), seed_df) == []
    assert bootstrap(reopen(), seed_df.limit(1)) == []
    assert_same_rows(reopen().read(SOURCE), seed_df)
    warehouse_df = reopen().read(WAREHOUSE)
    assert warehouse_df.schema == WAREHOUSE_SCHEMA and warehouse_df.isEmpty()


def test_scratch_step_cleans_up_only_its_own_files(spark):
    outer_stash = stash(spark.range(1))
    with files.scratch_step(spark):
        inner_stashes = stash_concurrently(spark.range(1), spark.range(2))
    assert Path(outer_stash.path).is_relative_to(files.get_shared_folder(spark))
    assert [
        files.exists(spark, stashed.path) for stashed in (outer_stash, *inner_stashes)
    ] == [True, False, False]


def test_cluster_without_shared_folder_raises_error():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        files.get_shared_folder(cluster_session)
