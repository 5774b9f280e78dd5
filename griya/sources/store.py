"""Versioned store of named tables with atomic updates.

Each update is written to a new numbered folder and becomes visible only once its commit marker exists.
Readers never see partial output from an interrupted job, and a table can be rebuilt from its own previous
version. Updates never overwrite, rename or delete files, so they are also safe on object stores.
Concurrent writers are not supported. Superseded versions are retained until they are expired.
"""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from griya.session import run_concurrently
from griya.sources import files

_COMMIT_MARKER = "_COMMITTED"
_SCHEMAS = "_schemas.json"


@dataclass(frozen=True)
class Expiry:
    """The result of expiring folders that a store no longer needs.

    This library deletes only folders written by the running application, and lists them in ``removed``.
    Folders from earlier applications are listed in ``left`` for the store's owner to delete.
    """

    removed: tuple[str, ...] = ()
    left: tuple[str, ...] = ()

    @classmethod
    def of(cls, spark: SparkSession, folders: Iterable[str]) -> "Expiry":
        """Expire ``folders``, deleting those owned by this application."""
        deleted = {folder: files.remove_if_owned(spark, folder) for folder in folders}
        return cls(
            tuple(filter(deleted.get, deleted)),
            tuple(folder for folder in deleted if not deleted[folder]),
        )

    def __add__(self, other: "Expiry") -> "Expiry":
        return Expiry(self.removed + other.removed, self.left + other.left)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with one numbered subfolder per version, each committed atomically."""

    spark: SparkSession
    root: str

    def _attempts(self) -> Iterator[tuple[int, str]]:
        for name in reversed(files.list_names(self.spark, self.root)):
            if match := re.fullmatch("([0-9]+)-[0-9a-f]+", name):
                yield int(match[1]), f"{self.root}/{name}"

    def versions(self) -> Iterator[tuple[int, str]]:
        """Yield the number and folder of each committed version, latest first."""
        return (
            attempt
            for attempt in self._attempts()
            if files.exists(self.spark, f"{attempt[1]}/{_COMMIT_MARKER}")
        )

    def latest_number(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return next((number for number, _ in self.versions()), -1)

    def latest_folder(self) -> str:
        """Return the folder of the latest committed version."""
        for _, folder in self.versions():
            return folder
        raise FileNotFoundError(f"Nothing has been committed to {self.root}.")

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block exits without an error."""
        folder = f"{self.root}/{self.latest_number() + 1:010d}-{files.generate_unique_name()}"
        yield folder
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")

    def needed(self, keep_versions: int) -> list[str]:
        """Return the latest version folders to retain. Keeping more than one lets in-progress reads finish."""
        if keep_versions < 1:
            raise ValueError("At least one version must be kept.")
        return [folder for _, folder in islice(self.versions(), keep_versions)]

    def expire(self, keep_versions: int) -> Expiry:
        """Expire versions not returned by ``needed``, along with uncommitted write attempts.

        Commit markers are deleted first, so an interruption never leaves a partially deleted version visible.
        """
        retained = self.needed(keep_versions)
        expired = [folder for _, folder in self._attempts() if folder not in retained]
        for folder in reversed(expired):
            files.remove_if_owned(self.spark, f"{folder}/{_COMMIT_MARKER}")
        return Expiry.of(self.spark, expired)


class TableStore(VersionedFolder):
    """Versioned Parquet tables. An update replaces the given tables and leaves the others unchanged."""

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Write ``tables`` in one atomic commit, so readers see either all of them or none."""
        with self.new_version() as folder:
            writes = [
                partial(df.write.parquet, f"{folder}/{name}")
                for name, df in tables.items()
            ]
            run_concurrently(self.spark, writes)
            schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
            files.write_text(self.spark, f"{folder}/{_SCHEMAS}", json.dumps(schemas))

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of a table."""
        return self.read_together(name)[0]

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read the latest published version of a table, or return None if it was never published."""
        return self.read(name) if any(self._updates_with(name)) else None

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read a consistent set of tables from the latest version that contains all of them."""
        for folder, schemas in self._updates_with(*names):
            return [self._read(schemas[name], f"{folder}/{name}") for name in names]
        raise FileNotFoundError(f"{self.root} holds no table {' and '.join(names)}.")

    def needed(self, keep_versions: int) -> list[str]:
        """Return the latest version folders to retain, plus any older ones that hold a table's current data."""
        latest_by_table = {
            name: folder
            for folder, schemas in reversed(list(self._updates_with()))
            for name in schemas
        }
        return sorted(
            {*super().needed(keep_versions), *latest_by_table.values()}, reverse=True
        )

    def _updates_with(self, *names: str) -> Iterator[tuple[str, dict]]:
        for _, folder in self.versions():
            schemas = json.loads(files.read_text(self.spark, f"{folder}/{_SCHEMAS}"))
            if all(name in schemas for name in names):
                yield folder, schemas

    def _read(self, schema: dict, path: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(path)
