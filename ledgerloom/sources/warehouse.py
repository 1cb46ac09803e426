"""A warehouse directory to which a job commits all its tables atomically.

Spark writes every table change to a new Parquet directory. Once all writes of a run have finished,
a small manifest records the paths that make up each table, along with the run's counters. Readers
use the latest manifest, so a job that fails partway has no visible effect and can be rerun safely.
Data files are never modified or deleted. Only one writer is supported at a time.

A table may be clustered by one column, so that updates to a few of its values rewrite few files.
The small directories left by frequent runs are compacted periodically, so the manifest grows with
table size rather than with the number of runs.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, wait
from contextlib import contextmanager
from functools import partial
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, explode, when, zeroifnull
from pyspark.sql.types import StructType

from ledgerloom.concurrency import run_in_background
from ledgerloom.operators.joins import (
    null_safe_semi_join,
    filter_by_key_range,
    null_safe_anti_join,
)
from ledgerloom.sources.filesystem import FileSystem
from ledgerloom.sources.scratch import new_scratch_path, scratch_scope

_MAX_RECENT_FOLDERS = 16
_SMALL_PART_BYTES = 32 * 2**20


class Route(NamedTuple):
    """The filter condition and output columns for one target table of a routed write."""

    condition: Column
    columns: Sequence[str]


class _TableState(NamedTuple):
    """A table's manifest entry. `recent` lists directories written since the last compaction."""

    schema: dict
    paths: list[str]
    file_format: str = "parquet"
    layout: str | None = None
    recent: Sequence[str] = ()


class Warehouse:
    """The committed tables under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._latest = {"version": 0, "tables": {}, "counters": {}}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table_names(self) -> list[str]:
        """Return the sorted names of the committed tables."""
        return sorted(self._manifest()["tables"])

    def read(self, name: str) -> DataFrame:
        """Read the table's latest committed snapshot. Later runs do not affect the result."""
        return _scan(self, _TableState(*self._manifest()["tables"][name]))

    def locations(self, name: str) -> list[str]:
        """Return the table's directory and file paths, for use by external readers."""
        table = _TableState(*self._manifest()["tables"][name])
        return [f"{self.root}/{path}" for path in table.paths]

    def counters(self) -> dict[str, int]:
        """Return the next IDs and log offsets as of the latest commit."""
        return dict(self._manifest()["counters"])

    @contextmanager
    def run(self) -> Iterator[Run]:
        """Stage table changes and commit them if the block and all its writes succeed.

        Scratch tables created inside the block are deleted on exit.
        """
        manifest = self._manifest()
        run = Run(self, manifest["tables"], manifest["counters"])
        with scratch_scope(self.spark):
            try:
                yield run
                run.merge_small_parts()
            finally:
                run.wait()
        changed_tables = {name: future.result() for name, future in run.writes.items()}
        if changed_tables or run.counters != manifest["counters"]:
            version = manifest["version"] + 1
            tables = manifest["tables"] | changed_tables
            new_manifest = {
                "version": version,
                "tables": tables,
                "counters": run.counters,
            }
            self._files.create_text(
                self._manifest_path(version), json.dumps(new_manifest)
            )

    def compact(self, most_parts: int = 16) -> list[str]:
        """Rewrite the tables that have more than `most_parts` paths and return their names."""
        with self.run() as run:
            fragmented = [
                n for n in self.table_names() if len(self.locations(n)) > most_parts
            ]
            for name in fragmented:
                run.replace(
                    name,
                    run.read(name),
                    _TableState(*self._manifest()["tables"][name]).layout,
                )
        return fragmented

    def unused_folders(self) -> list[str]:
        """List orphaned directories from superseded versions and failed runs, for manual cleanup.

        Call only while no job is running, since its uncommitted directories would be listed too.
        """
        referenced = {
            "/".join(path.split("/")[:2])
            for table in self._manifest()["tables"].values()
            for path in _TableState(*table).paths
        }
        return sorted(
            f"{self.root}/{name}/{folder}"
            for name in self.table_names()
            if self._files.exists(f"{self.root}/{name}")
            for folder in self._files.names_in(f"{self.root}/{name}")
            if f"{name}/{folder}" not in referenced
        )

    def _manifest(self) -> dict:
        """Return the latest manifest. Versions are contiguous, so no file listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        latest, step = self._latest, 1
        while not is_missing(latest["version"] + step):
            step *= 2
        if step > 1:
            candidates = range(latest["version"] + step // 2, latest["version"] + step)
            max_version = candidates[
                bisect_left(candidates, True, lo=1, key=is_missing) - 1
            ]
            latest = self._latest = json.loads(
                self._files.read_text(self._manifest_path(max_version))
            )
        return latest

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012}.json"


class Run:
    """Uncommitted changes to a warehouse.

    Writes start immediately and run concurrently; changes to one table apply in submission order.
    `counters` holds the next IDs and log offsets, which are committed with the tables.
    """

    def __init__(
        self, warehouse: Warehouse, tables: dict, counters: dict[str, int]
    ) -> None:
        self.spark = warehouse.spark
        self.counters = dict(counters)
        self.writes: dict[str, Future[_TableState]] = {}
        self._started: list[Future] = []
        self._warehouse = warehouse
        self._published = {name: _TableState(*table) for name, table in tables.items()}

    def has(self, name: str) -> bool:
        """Return whether the table is committed or has been written to in this run."""
        return name in self.writes or name in self._published

    def read(self, name: str) -> DataFrame:
        """Read the table including this run's changes, blocking until they are written."""
        table = (
            self.writes[name].result() if name in self.writes else self._published[name]
        )
        return _scan(self._warehouse, table)

    def read_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join the table with the distinct `keys`, null-safely on all key columns."""
        return null_safe_semi_join(_prune_by_keys(self.read(name), keys), keys)

    def read_appended(self, name: str) -> DataFrame:
        """Read the rows added by this run. The run must only have appended to the table."""
        table = self.writes[name].result()
        num_committed = (
            len(self._published[name].paths) if name in self._published else 0
        )
        return _scan(self._warehouse, table._replace(paths=table.paths[num_committed:]))

    def replace(self, name: str, df: DataFrame, layout: str | None = None) -> None:
        """Overwrite the table with `df`, clustering files by the `layout` column if given."""
        write_future = self._start_write(name, df, layout)
        self._change(name, lambda _: write_future.result())

    def replace_text(self, name: str, lines: DataFrame) -> None:
        """Overwrite the table with one string column as text, keeping sort order across files."""
        self._change(name, lambda _: self._write(name, lines, file_format="text"))

    def append(self, name: str, df: DataFrame, layout: str | None = None) -> None:
        """Append `df` to the table, creating the table if it does not exist."""
        write_future = self._start_write(name, df, layout)
        self._change(
            name, lambda current: _merge_table_states(current, write_future.result())
        )

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows that match one of the distinct `keys` on all key columns."""
        if self.has(name):
            self._change(name, lambda current: self._without(name, current, keys))

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        layout: str | None = None,
    ) -> None:
        """Insert the rows of `df`, replacing existing rows that have the same key."""
        write_future = self._start_write(name, df, layout)

        def update_state(current: _TableState | None) -> _TableState:
            if current is not None:
                keys = _scan(self._warehouse, write_future.result()).select(
                    *key_columns
                )
                current = self._without(name, current, keys)
            return _merge_table_states(current, write_future.result())

        self._change(name, update_state)

    def route(
        self,
        df: DataFrame,
        routes: Mapping[str, Route],
        *,
        append: bool,
        overlap: Literal["share", "copy"] | None = None,
    ) -> None:
        """Write each row to the first table whose condition it matches, in one pass over `df`.

        With `overlap`, a row goes to all matching tables, which share files or each get a copy.
        """
        root = self._warehouse.root
        folder = f"{next(iter(routes))}/{uuid4().hex}"
        routes_by_flag = {
            1 << index: route for index, route in enumerate(routes.values())
        }
        flags = [when(route.condition, flag) for flag, route in routes_by_flag.items()]
        if overlap == "copy":
            route_mask = explode(array(*flags))
        else:
            route_mask = sum(map(zeroifnull, flags)) if overlap else coalesce(*flags)
        select_exprs = []
        for column in df.columns:
            if column_mask := sum(
                flag
                for flag, route in routes_by_flag.items()
                if column in route.columns
            ):
                select_exprs.append(
                    f"IF(route & {column_mask} > 0, `{column}`, NULL) AS `{column}`"
                )
        routed = df.withColumn("route", route_mask).filter("route > 0")
        writer = routed.selectExpr(*select_exprs, "route").write.partitionBy("route")

        def write_partitions() -> list[int]:
            writer.parquet(f"{root}/{folder}")
            entries = FileSystem(self.spark, root).names_in(f"{root}/{folder}")
            return sorted(
                int(entry.removeprefix("route="))
                for entry in entries
                if "route=" in entry
            )

        def update_state(flag: int, current: _TableState | None) -> _TableState:
            paths = [
                f"{folder}/route={mask}"
                for mask in write_future.result()
                if mask & flag
            ]
            schema = StructType(
                [df.schema[column] for column in routes_by_flag[flag].columns]
            )
            added = _TableState(schema.jsonValue(), paths, recent=paths)
            return _merge_table_states(current, added) if append else added

        write_future = self._start(write_partitions)
        for flag, name in zip(routes_by_flag, routes):
            self._change(name, partial(update_state, flag))

    def discard(self, name: str) -> None:
        """Roll back this run's changes to the table."""
        self.writes.pop(name, None)

    def merge_small_parts(self) -> None:
        """Compact small recent files in changed tables that have reached `_MAX_RECENT_FOLDERS`."""
        for name in self.writes.keys() & self._published.keys():
            if len(self._published[name].recent) >= _MAX_RECENT_FOLDERS:
                self._change(name, partial(self._merged, name))

    def wait_for(self, name: str) -> None:
        """Block until this run's changes to the table are written, re-raising any write error."""
        self.writes[name].result()

    def wait(self) -> None:
        """Block until all writes have finished, whether or not they succeeded."""
        wait(self._started)

    def _start[T](self, action: Callable[[], T]) -> Future[T]:
        self._started.append(future := run_in_background(self.spark, action))
        return future

    def _start_write(
        self, name: str, df: DataFrame, layout: str | None
    ) -> Future[_TableState]:
        return self._start(partial(self._write, name, df, layout))

    def _change(
        self, name: str, update_state: Callable[[_TableState | None], _TableState]
    ) -> None:
        previous_write = self.writes.get(name)
        self.writes[name] = self._start(
            lambda: update_state(
                previous_write.result() if previous_write else self._published.get(name)
            )
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: str | None = None,
        file_format: str = "parquet",
    ) -> _TableState:
        path = f"{name}/{uuid4().hex}"
        if layout:
            # Unlike a plain repartition, rebalancing splits a skewed key across several tasks.
            df = df.hint("rebalance", layout).sortWithinPartitions(layout)
        df.write.format(file_format).save(f"{self._warehouse.root}/{path}")
        return _TableState(df.schema.jsonValue(), [path], file_format, layout, [path])

    def _merged(self, name: str, current: _TableState) -> _TableState:
        root = self._warehouse.root
        fs = FileSystem(self.spark, self._warehouse.root)
        recent_paths = [
            path for path in current.paths if path.startswith(tuple(current.recent))
        ]
        small_paths = {
            path
            for path in recent_paths
            if fs.size(f"{root}/{path}") < _SMALL_PART_BYTES
        }
        if len(small_paths) < 2:
            return current._replace(recent=list(small_paths))
        df = _scan(self._warehouse, current._replace(paths=sorted(small_paths)))
        output_df = df if current.layout else df.hint("rebalance")
        compacted = self._write(name, output_df, current.layout)
        unchanged_paths = [path for path in current.paths if path not in small_paths]
        return _merge_table_states(
            current._replace(paths=unchanged_paths, recent=()), compacted
        )

    def _without(self, name: str, current: _TableState, keys: DataFrame) -> _TableState:
        """Delete the rows matching `keys` by rewriting only the files that contain them."""
        df = _scan(self._warehouse, current)
        file_keys = _prune_by_keys(df, keys).selectExpr(
            *keys.columns, "_metadata.file_name AS _file"
        )
        matched_files = {
            row[0]
            for row in null_safe_semi_join(file_keys, keys)
            .select("_file")
            .distinct()
            .collect()
        }
        if not matched_files:
            return current
        unchanged_paths, stale_paths = [], []
        for path in _relative_file_paths(current, df.inputFiles()):
            (
                stale_paths
                if path.rpartition("/")[2] in matched_files
                else unchanged_paths
            ).append(path)
        remaining_df = null_safe_anti_join(
            _scan(self._warehouse, current._replace(paths=stale_paths)), keys
        )
        # The manifest lists a directory as a single path until one of its files is rewritten.
        affected_dirs = {path.rpartition("/")[0] for path in stale_paths}
        paths = [
            path
            for path in current.paths
            if not {path, path.rpartition("/")[0]} & affected_dirs
        ]
        paths += [
            path for path in unchanged_paths if path.rpartition("/")[0] in affected_dirs
        ]
        rewritten = self._write(name, remaining_df, current.layout)
        return _merge_table_states(current._replace(paths=paths), rewritten)


def round_trip_table(name: str, df: DataFrame) -> DataFrame:
    """Write `df` as the only table of a temporary warehouse and read it back."""
    warehouse = Warehouse.temporary(df.sparkSession)
    with warehouse.run() as run:
        run.replace(name, df)
    return warehouse.read(name)


def _scan(warehouse: Warehouse, table: _TableState) -> DataFrame:
    reader = warehouse.spark.read.schema(StructType.fromJson(table.schema))
    paths = [f"{warehouse.root}/{path}" for path in table.paths]
    return reader.format(table.file_format).load(paths)


def _prune_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` to the range of `keys` if it has enough files to benefit from data skipping."""
    is_large = (
        len(df.inputFiles()) > 2 * df.sparkSession.sparkContext.defaultParallelism
    )
    return filter_by_key_range(df, keys) if is_large else df


def _relative_file_paths(table: _TableState, uris: Sequence[str]) -> Iterator[str]:
    """Yield each of the table's file URIs as a path relative to the warehouse root."""
    table_paths = set(table.paths)
    depths = {path.count("/") + extra for path in table_paths for extra in (1, 2)}
    for uri in uris:
        suffixes = ("/".join(uri.split("/")[-depth:]) for depth in depths)
        yield next(
            s
            for s in suffixes
            if s in table_paths or s.rpartition("/")[0] in table_paths
        )


def _merge_table_states(current: _TableState | None, added: _TableState) -> _TableState:
    if current is None:
        return added
    expected, actual = (
        StructType.fromJson(t.schema).simpleString() for t in (current, added)
    )
    if expected != actual:
        raise ValueError(f"Cannot add rows of {actual} to a table of {expected}.")
    return current._replace(
        paths=current.paths + added.paths,
        layout=added.layout or current.layout,
        recent=[*current.recent, *added.recent],
    )
