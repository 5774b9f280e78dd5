"""Append-only Parquet tables whose small files can be compacted without affecting concurrent readers.

Every write creates new ``batch=`` folders under the tables' partition folders. Each store version is a
manifest of these folders, so an append or compaction takes effect atomically when its manifest is
committed, and orphan files from an interrupted write are never read. Concurrent writers are not supported.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from griya.operators.frames import (
    with_columns,
    join_lookup,
    project,
    create_small_df,
    summarize,
)
from griya.schema import DataError, ddl
from griya.session import run_concurrently, temporary_conf_defaults
from griya.sources import files
from griya.sources.store import Expiry, VersionedFolder

_MANIFEST_FILE = "contents.json"
_FILES_PER_TASK = 2

# Without this, each task sorts its rows by output partition before writing, even if there is only one.
_WRITE_UNSORTED = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


@dataclass(frozen=True)
class Table:
    """Table metadata: column types, partition columns and batch paths relative to the table's folder."""

    types: dict[str, str]
    partition_by: list[str]
    batches: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version: its tables keyed by folder, and the last recorded append sequence number."""

    tables: dict[str, Table] = field(default_factory=dict)
    last_append: int = -1


def get_batch_partition(batch: str) -> str:
    """Return a batch's partition folder, or an empty string for an unpartitioned table."""
    return batch.rpartition("/")[0]


@dataclass(frozen=True)
class BatchStore:
    """Versioned tables named by their folder under ``root``. An empty name refers to ``root`` itself."""

    spark: SparkSession
    root: str

    @property
    def log(self) -> VersionedFolder:
        """The commit log of versions that can still be read."""
        return VersionedFolder(self.spark, f"{self.root}/_index/versions")

    def contents(self, version_folder: str | None = None) -> Manifest:
        """Read the manifest in ``version_folder``, defaulting to the latest version."""
        version_folder = version_folder or next(
            (folder for _, folder in self.log.versions()), None
        )
        if version_folder is None:
            return Manifest()
        raw_manifest = json.loads(
            files.read_text(self.spark, f"{version_folder}/{_MANIFEST_FILE}")
        )
        return Manifest(
            {name: Table(**table) for name, table in raw_manifest["tables"].items()},
            raw_manifest["last_append"],
        )

    def check_columns(self, name: str, types: Mapping[str, str]) -> None:
        """Raise ``DataError`` if the stored schema differs in column names, order or types."""
        stored_table = self.contents().tables.get(name)
        if stored_table and ddl(stored_table.types) != ddl(types):
            raise DataError(
                f"{self._folder(name)} has the columns {ddl(stored_table.types)}, not {ddl(types)}."
            )

    def append(
        self,
        dfs_by_table: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
        number: int | None = None,
    ) -> None:
        """Append to several tables in one commit. Writers can record a sequence ``number`` to detect retries.

        Rebalancing produces a few well-sized files per partition and splits skewed partitions across tasks.
        """
        previous = self.contents()

        def append_to_table(name: str, df: DataFrame) -> Table:
            table = previous.tables.get(name) or Table(
                dict(df.dtypes), list((partition_by or {}).get(name, ()))
            )
            new_batches = self._write(
                name, table, df.hint("rebalance", *table.partition_by)
            )
            return replace(table, batches=[*table.batches, *new_batches])

        for name, df in dfs_by_table.items():
            self.check_columns(name, dict(df.dtypes))
        tables = dict(
            zip(
                dfs_by_table,
                run_concurrently(
                    self.spark,
                    [partial(append_to_table, *item) for item in dfs_by_table.items()],
                ),
            )
        )
        self._commit(
            Manifest(
                previous.tables | tables,
                previous.last_append if number is None else number,
            ),
            previous,
        )

    def read(
        self,
        name: str,
        types: Mapping[str, str],
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read a table. Partitions rejected by ``partition_filter`` are pruned before file listing."""
        table = self.contents().tables.get(name) or Table(dict(types), [])
        return self.rows_of(
            name, replace(table, types=dict(types)), partition_filter
        ).select(*types)

    def rows_of(
        self,
        name: str,
        table: Table,
        partition_filter: Callable[[str], bool] | None = None,
    ) -> DataFrame:
        """Read the batches in ``table``, adding each row's source file (``data_file``) and row index (``place``)."""
        paths = [
            f"{self._folder(name)}/{batch}"
            for batch in table.batches
            if partition_filter is None or partition_filter(get_batch_partition(batch))
        ]
        if not paths:
            return create_small_df(
                self.spark, [], f"{ddl(table.types)}, data_file string, place bigint"
            )
        reader = self.spark.read.schema(f"{ddl(table.types)}, batch string").option(
            "basePath", self._folder(name)
        )
        metadata_exprs = [
            "_metadata.file_path AS data_file",
            "_metadata.row_index AS place",
        ]
        return reader.parquet(*paths).selectExpr(*table.types, *metadata_exprs)

    def compact(self, max_file_rows: int) -> list[str]:
        """Compact, in one commit, partitions with a file above ``max_file_rows`` or over twice the files needed.

        Returns the compacted partition folders. Other partitions are only scanned for row counts, and no
        version is committed if nothing needs compaction.
        """
        previous = self.contents()
        tables = dict(previous.tables)
        compacted_folders = []
        for name, table in previous.tables.items():
            if to_compact := self._untidy_partitions(name, table, max_file_rows):
                tables[name] = self._merge(name, table, to_compact, max_file_rows)
                compacted_folders += [
                    f"{self._folder(name)}/{unquote(partition)}".rstrip("/")
                    for partition in to_compact
                ]
        self._commit(replace(previous, tables=tables), previous)
        return compacted_folders

    def _untidy_partitions(
        self, name: str, table: Table, max_file_rows: int
    ) -> dict[str, int]:
        file_stats_df = with_columns(
            summarize(self.rows_of(name, table), ["data_file"], n="count(*)"),
            folder=_partition_expr(table),
        )
        partition_stats_df = summarize(
            file_stats_df,
            ["folder"],
            n_rows="sum(n)",
            n_files="count(*)",
            largest="max(n)",
        )
        to_compact_df = partition_stats_df.filter(
            f"largest > {max_file_rows} OR n_files > ceil(2 * n_rows / {max_file_rows})"
        )
        return dict(to_compact_df.select("folder", "n_rows").collect())

    def _merge(
        self, name: str, table: Table, row_counts: Mapping[str, int], max_file_rows: int
    ) -> Table:
        """Rewrite the partitions in ``row_counts`` and return the updated table metadata.

        Each task writes at most one undersized file, so a large partition gets one task per few full files.
        Repartitioning by explicit task ID rather than by hash gives each task one slice of a single
        partition, which it streams to its output files.
        """
        partitions = set(map(unquote, row_counts))
        task_counts = {
            folder: math.ceil(n_rows / max_file_rows / _FILES_PER_TASK)
            for folder, n_rows in row_counts.items()
        }
        offsets = accumulate(task_counts.values(), initial=0)
        task_ranges = (
            {"_folder": folder, "_first": offset, "_tasks": task_counts[folder]}
            for folder, offset in zip(task_counts, offsets)
        )
        df = with_columns(
            self.rows_of(name, table, partitions.__contains__),
            _folder=_partition_expr(table),
        )
        task_ranges_df = create_small_df(
            self.spark, task_ranges, "_folder string, _first int, _tasks int"
        )
        joined_df = join_lookup(df, task_ranges_df, ["_folder"], "place")
        assigned_df = project(
            joined_df,
            *table.types,
            _task="int(_first + pmod(xxhash64(data_file, place), _tasks))",
        )
        repartitioned_df = assigned_df.repartitionById(
            sum(task_counts.values()), "_task"
        ).drop("_task")
        with temporary_conf_defaults(self.spark, _WRITE_UNSORTED):
            new_batches = self._write(name, table, repartitioned_df, max_file_rows)
        unchanged_batches = [
            batch
            for batch in table.batches
            if get_batch_partition(batch) not in partitions
        ]
        return replace(table, batches=[*unchanged_batches, *new_batches])

    def expire(self, keep_versions: int) -> Expiry:
        """Expire all but the latest ``keep_versions`` versions, and any batches no retained version references."""
        retained = [
            self.contents(folder).tables for folder in self.log.needed(keep_versions)
        ]
        unreferenced = []
        for name, table in self.contents().tables.items():
            referenced = {
                batch
                for tables in retained
                if name in tables
                for batch in tables[name].batches
            }
            unreferenced += [
                f"{self._folder(name)}/{path}"
                for path in self._batches(name, table, "*")
                if path not in referenced
            ]
        return self.log.expire(keep_versions) + Expiry.of(self.spark, unreferenced)

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name}".rstrip("/")

    def _write(
        self, name: str, table: Table, df: DataFrame, max_file_rows: int = 0
    ) -> list[str]:
        batch_id = files.generate_unique_name()
        writer = (
            with_columns(df, batch=f"'{batch_id}'")
            .write.mode("append")
            .option("maxRecordsPerFile", max_file_rows)
        )
        writer.partitionBy(*table.partition_by, "batch").parquet(self._folder(name))
        return self._batches(name, table, batch_id)

    def _batches(self, name: str, table: Table, batch_pattern: str) -> list[str]:
        glob_parts = [
            *(f"{column}=*" for column in table.partition_by),
            f"batch={batch_pattern}",
        ]
        return files.glob_paths(self.spark, self._folder(name), "/".join(glob_parts))

    def _commit(self, manifest: Manifest, previous: Manifest) -> None:
        if manifest != previous:
            with self.log.new_version() as version_folder:
                files.write_text(
                    self.spark,
                    f"{version_folder}/{_MANIFEST_FILE}",
                    json.dumps(asdict(manifest)),
                )


def _partition_expr(table: Table) -> str:
    """Build a SQL expression that extracts the URI-encoded partition folder from ``data_file``."""
    depth = len(table.partition_by)
    return (
        f"substring_index(substring_index(data_file, '/', -{depth + 2}), '/', {depth})"
    )
