"""Append-only store of collected listings, partitioned by snapshot date."""

import datetime
import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from griya.schema import LISTING_TYPES, DataError
from griya.sources import files
from griya.sources.batches import BatchStore, get_batch_partition

# Key columns for listings scraped from pages and for listings imported from a table.
PAGE_KEYS = {"snapshot_id": "bigint", "fetch_id": "bigint", "position": "int"}
ROW_KEYS = {"row_id": "bigint", "snapshot_id": "bigint"}

# The empty table name places the listings directly in the store's root folder.
LISTINGS = ""
_INDEX = "_index/dates"
_INDEX_TYPES = {"snapshot_id": "bigint", "snapshot_date": "date"}


@dataclass(frozen=True)
class SnapshotStore:
    """Parquet store whose schema is the ``keys`` followed by the listing columns in their standard order.

    An index table maps each snapshot to its dates, enabling partition pruning when reading by snapshot.
    Always read through this class: the folders may also contain files from old or uncommitted versions.
    """

    spark: SparkSession
    root: str
    keys: dict[str, str] = field(default_factory=PAGE_KEYS.copy)

    @property
    def batches(self) -> BatchStore:
        """The underlying ``BatchStore`` that manages files and versions."""
        return BatchStore(self.spark, self.root)

    @property
    def _types(self) -> dict[str, str]:
        return {**self.keys, "snapshot_date": "date", **LISTING_TYPES}

    def folder_of(self, date: datetime.date | str) -> str:
        """Return the partition folder for ``date``."""
        return f"{self.root}/snapshot_date={date}"

    def check_columns(self) -> None:
        """Raise ``DataError`` if the folder contains unrelated data, or if column names, order or types differ."""
        self.batches.check_columns(LISTINGS, self._types)
        if self.batches.log.latest_number() < 0:
            entries = [
                *files.list_names(self.spark, self.root),
                *files.glob_paths(self.spark, self.root, "snapshot_*/*"),
            ]
            if not all(
                re.fullmatch("[_.].*|snapshot_date=[^/]+(/batch=.+)?", entry)
                for entry in entries
            ):
                raise DataError(
                    f"{self.root} holds data that was not appended to it as a store; use a new folder."
                )

    def append(self, listings_df: DataFrame) -> None:
        """Atomically append rows to their date partitions, leaving existing rows unchanged.

        ``listings_df`` is evaluated twice: once for the data and once for the index.
        """
        self.check_columns()
        typed_df = listings_df.selectExpr(
            *(
                f"cast({name} AS {dtype}) AS {name}"
                for name, dtype in self._types.items()
            )
        )
        tables = {LISTINGS: typed_df, _INDEX: typed_df.select(*_INDEX_TYPES).distinct()}
        self.batches.append(tables, partition_by={LISTINGS: ["snapshot_date"]})

    def read(self) -> DataFrame:
        """Read all stored rows. The result is empty if nothing has been appended yet."""
        return self.batches.read(LISTINGS, self._types)

    def read_dates(self, dates: Iterable[datetime.date]) -> DataFrame:
        """Read the rows for ``dates``, pruning other partitions before file listing."""
        return self.batches.read(
            LISTINGS,
            self._types,
            {f"snapshot_date={date}" for date in dates}.__contains__,
        )

    def read_snapshots(self, condition: str) -> DataFrame:
        """Read the rows whose ``snapshot_id`` satisfies ``condition``, scanning only their date partitions."""
        dates = (
            self.batches.read(_INDEX, _INDEX_TYPES)
            .filter(condition)
            .select("snapshot_date")
            .distinct()
            .collect()
        )
        return self.read_dates(date for (date,) in dates).filter(condition)

    def read_latest(self) -> DataFrame:
        """Read the rows for the latest snapshot date."""
        table = self.batches.contents().tables.get(LISTINGS)
        if not (table and table.batches):
            raise FileNotFoundError(
                f"{self.root} holds no snapshot; collect listings first."
            )
        return self.batches.read(
            LISTINGS, self._types, get_batch_partition(max(table.batches)).__eq__
        )
