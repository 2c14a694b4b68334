"""Hadoop file system helpers and scratch space management in the shared directory."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Partition column that separates a directory's temporary rows from its permanent rows.
SET_ASIDE = "set_aside"

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's immediate child paths, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().toString() for status in fs.listStatus(hadoop_path)]


def list_data_children(spark: SparkSession, path: str) -> list[str]:
    """Like ``list_children``, but exclude the marker and hidden files that Spark readers skip."""
    return [
        child
        for child in list_children(spark, path)
        if child.rpartition("/")[2][0] not in "._"
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if the path already exists."""
    fs, hadoop_path = _locate(spark, path)
    _, temp_path = _locate(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)


class UniqueFolder:
    """A directory with a unique random name. This is the only kind of path that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_set_aside(self) -> None:
        """Delete only the partition where ``SET_ASIDE`` is true."""
        fs, hadoop_path = _locate(self._spark, f"{self.path}/{SET_ASIDE}=true")
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = _locate(self._spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in spark.checkpoint.dir."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lobbycard-"))
    return sc.getCheckpointDir()


def _get_run_folder(spark: SparkSession) -> str:
    with _run_folders_lock:
        shared_dir = get_shared_folder(spark)
        if shared_dir not in _run_folders:
            folder = UniqueFolder(spark, shared_dir, "lobbycard")
            folder.remove_at_exit()
            _run_folders[shared_dir] = folder.path
        return _run_folders[shared_dir]


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a shared scratch directory, deleted when the current step or the application ends."""
    return UniqueFolder(spark, _step_folder.get() or _get_run_folder(spark), prefix)


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch data written inside the block so it does not accumulate in long runs."""
    folder = create_scratch_folder(spark, "step")
    token = _step_folder.set(folder.path)
    try:
        yield
    finally:
        _step_folder.reset(token)
        folder.remove()
