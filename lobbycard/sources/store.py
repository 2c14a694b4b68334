"""A directory of Parquet tables with atomic multi-table commits.

Spark cannot overwrite a directory it is reading, and an interrupted overwrite corrupts the table.
Rows are therefore always written to a new directory under ``data/``. They become part of a table
once a numbered manifest under ``releases/`` references that directory, and readers use the latest
manifest. Updates are copy-on-write: only Parquet files containing changed rows are rewritten, and
the next release reuses the rest. A store expects one writer at a time.
"""

import json
import posixpath
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lobbycard import files
from lobbycard.errors import PublishConflictError
from lobbycard.operators.measured import (
    DENSE_CODEC,
    WriteResult,
    write_measured,
    write_partitioned,
    write_split,
)
from lobbycard.operators.places import ROW_LOCATION, hash_file_path
from lobbycard.operators.rows import create_literal_df
from lobbycard.schemas import STRING, build_schema
from lobbycard.session import run_concurrently

_MANIFEST_SCHEMA = build_schema(path=STRING)


class Revision(NamedTuple):
    """An unpublished table version: all of its ``paths``, and the newly ``written`` data."""

    paths: list[str]
    written: WriteResult


class Store:
    """A snapshot of the tables under ``root`` when opened, plus this instance's later commits.

    Without a root, the store uses scratch space and lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, root or files.create_scratch_folder(spark, "store").path
        )
        self.release = self._newest_release()
        self._state: dict[str, dict[str, Any]] = {"tables": {}, "marks": {}}
        if self.release:
            self._state = json.loads(
                files.read_text(spark, self._release_path(self.release))
            )

    def exists(self, name: str) -> bool:
        """Return whether the table has been published and not dropped."""
        return name in self._state["tables"]

    def paths(self, name: str) -> list[str]:
        """Return the directories and individual files that contain the table's data."""
        return list(self._state["tables"][name]["folders"]) if self.exists(name) else []

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a published table. Later releases do not affect the DataFrame."""
        return self.read_files(name, self.paths(name))

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read a subset of a table's files."""
        if not self.exists(name):
            raise LookupError(f"the store {self.root} has no table {name}")
        schema = StructType.fromJson(self._state["tables"][name]["schema"])
        if not paths:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def files_at(self, name: str, locations_df: DataFrame) -> list[str]:
        """Resolve row locations to table files. Collects as many paths as Spark lists in a scan."""
        file_hashes = {
            row.file
            for row in locations_df.select(f"{ROW_LOCATION}.file").distinct().collect()
        }
        if not file_hashes:
            return []
        paths_df = create_literal_df(
            self.spark, list(zip(self.read(name).inputFiles())), _MANIFEST_SCHEMA
        )
        table_files = paths_df.select(hash_file_path(paths_df.path), "path").collect()
        if file_hashes - {row.file for row in table_files}:
            raise ValueError(f"the rows do not come from the files of {name}")
        matched_paths = (
            unquote(row.path) for row in table_files if row.file in file_hashes
        )
        return [files.qualify_path(self.spark, path) for path in matched_paths]

    def revised(
        self, name: str, stale_files: Sequence[str], result: WriteResult
    ) -> Revision:
        """Build a table revision that replaces ``stale_files`` with the files in ``result``."""
        removed_paths = set(stale_files)
        affected_dirs = set(map(posixpath.dirname, stale_files))
        current_paths = [
            entry
            for path in self.paths(name)
            for entry in (
                files.list_data_children(self.spark, path)
                if path in affected_dirs
                else [path]
            )
        ]
        if missing_paths := removed_paths.difference(current_paths):
            raise ValueError(f"{min(missing_paths)} is not a file of {name}")
        added_paths = (
            (self._partitions(result.path) or [result.path]) if result.rows else []
        )
        return Revision(
            [path for path in current_paths if path not in removed_paths] + added_paths,
            result,
        )

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that was published with the tables."""
        return self._state["marks"].get(name, default)

    def create_if_absent(
        self, name: str, schema: StructType, seed_paths: Sequence[str] = ()
    ) -> bool:
        """Create a table with ``schema`` if it does not exist, and return whether it was created.

        The table starts empty, or as a shallow clone of the Parquet data at ``seed_paths``. Those
        files are read in place and never modified, and must exist for as long as a release
        references them. Only data with Hive-style partition directories is copied.
        """
        if self.exists(name):
            return False
        if any(map(self._partitions, seed_paths)):
            seed_df = self.spark.read.schema(schema).parquet(*seed_paths)
            self.publish({name: seed_df.select(schema.names)})
            return True
        qualified_paths = [files.qualify_path(self.spark, path) for path in seed_paths]
        metadata = {"schema": schema.jsonValue(), "folders": qualified_paths}
        self._advance({**self._state["tables"], name: metadata}, self._state["marks"])
        return True

    def write(self, rows: DataFrame, label: str, **metrics: Column) -> WriteResult:
        """Write rows to a new directory. They are not visible to readers until published."""
        output_dir = self._new_folder(label)
        result = write_measured(rows, output_dir.path, DENSE_CODEC, **metrics)
        if not result.rows:
            output_dir.remove()
        return result

    def write_split(
        self, rows: DataFrame, label: str, flag_col: str
    ) -> tuple[WriteResult, WriteResult]:
        """Like ``write``, but separate the rows where ``flag_col`` is true from the rest."""
        return write_split(rows, self._new_folder(label).path, flag_col, DENSE_CODEC)

    @contextmanager
    def setting_aside(
        self, rows: DataFrame, label: str
    ) -> Iterator[tuple[WriteResult, WriteResult]]:
        """Like ``write_split`` on ``files.SET_ASIDE``, but delete flagged rows after the block."""
        output_dir = self._new_folder(label)
        flagged, unflagged = write_split(
            rows, output_dir.path, files.SET_ASIDE, DENSE_CODEC
        )
        yield flagged, unflagged
        if unflagged.rows:
            output_dir.remove_set_aside()
        else:
            output_dir.remove()

    def write_partitioned(
        self, rows: DataFrame, label: str, partition_col: str
    ) -> WriteResult:
        """Like ``write``, but partition the output by a helper column."""
        return write_partitioned(
            rows, self._new_folder(label).path, partition_col, DENSE_CODEC
        )

    def write_all(
        self, tables: Mapping[str, DataFrame | WriteResult | Revision]
    ) -> dict:
        """Write the DataFrames concurrently, passing through entries that are already written."""
        pending = [name for name, rows in tables.items() if isinstance(rows, DataFrame)]
        write_actions = (partial(self.write, tables[name], name) for name in pending)
        return {
            **tables,
            **dict(zip(pending, run_concurrently(self.spark, *write_actions))),
        }

    def publish(
        self,
        tables: Mapping[str, DataFrame | WriteResult | Revision] | None = None,
        *,
        append: Mapping[str, DataFrame | WriteResult] | None = None,
        drop: Sequence[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically replace ``tables``, ``append`` to or ``drop`` others, and set ``marks``.

        Any unwritten DataFrames are written first.
        """
        replacements, appends = run_concurrently(
            self.spark,
            partial(self.write_all, tables or {}),
            partial(self.write_all, append or {}),
        )
        removed = {*drop, *replacements}
        next_tables = {
            name: metadata
            for name, metadata in self._state["tables"].items()
            if name not in removed
        }
        for name, result in [*replacements.items(), *appends.items()]:
            if isinstance(result, Revision):
                next_tables[name] = {
                    **self._state["tables"][name],
                    "folders": result.paths,
                }
                continue
            schema = result.frame.schema.jsonValue()
            current_paths = next_tables[name]["folders"] if name in next_tables else []
            if current_paths and schema != next_tables[name]["schema"]:
                raise ValueError(
                    f"the rows to append do not have the columns of {name}"
                )
            next_tables[name] = {
                "schema": schema,
                "folders": current_paths + ([result.path] if result.rows else []),
            }
        self._advance(next_tables, {**self._state["marks"], **(marks or {})})

    def lacking(
        self, name: str, rows: DataFrame, condition: Column | str = "true"
    ) -> DataFrame:
        """Return ``rows`` minus the table's rows that match ``condition``, as in ``EXCEPT ALL``."""
        return (
            rows.exceptAll(self.read(name).filter(condition))
            if self.paths(name)
            else rows
        )

    @contextmanager
    def staged(self, name: str, rows: DataFrame) -> Iterator[WriteResult]:
        """Publish a staging table for the duration of a block, replacing any table of that name.

        If the block fails, the table is kept for inspection until the next attempt replaces it.
        """
        staging_dir = self._new_folder(name)
        result = write_measured(rows, staging_dir.path, DENSE_CODEC)
        self.publish({name: result})
        yield result
        self.publish(drop=[name])
        staging_dir.remove()

    def unused_folders(self) -> list[str]:
        """List directories no current table references, left by old releases or aborted loads.

        A reader may still be using one, so removing them is left to the owner's retention policy.
        """
        data_prefix = f"{self.root}/data/"
        paths = (path for name in self._state["tables"] for path in self.paths(name))
        referenced_dirs = {
            data_prefix + path.removeprefix(data_prefix).partition("/")[0]
            for path in paths
        }
        return sorted(
            set(files.list_children(self.spark, data_prefix)) - referenced_dirs
        )

    def _partitions(self, directory: str) -> list[str]:
        children = files.list_data_children(self.spark, directory)
        return [
            path
            for path in children
            if path != directory and "=" in posixpath.basename(path)
        ]

    def _new_folder(self, label: str) -> files.UniqueFolder:
        return files.UniqueFolder(self.spark, f"{self.root}/data", label)

    def _release_path(self, release: int) -> str:
        return f"{self.root}/releases/{release:010d}.json"

    def _newest_release(self) -> int:
        """Find the latest release by exponential search. Gapless numbering avoids a listing."""
        latest, step = 0, 1
        while step:
            if files.exists(self.spark, self._release_path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _advance(self, tables: dict[str, Any], marks: dict[str, Any]) -> None:
        state = {"tables": tables, "marks": marks}
        path = self._release_path(self.release + 1)
        if not files.create_text_atomically(self.spark, path, json.dumps(state)):
            raise PublishConflictError(f"{path} was published by another writer")
        self.release, self._state = self.release + 1, state


def project_columns(result: WriteResult, columns: Sequence[str]) -> WriteResult:
    """Select the columns to publish, hiding helper columns without rewriting the files."""
    return replace(result, frame=result.frame.select(*columns))
