"""Layout of the output directory that jobs use to share their results."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from griya.operators.datasets import DatasetPair
from griya.sources import csv_folders, deliveries, files
from griya.sources.snapshots import SnapshotStore
from griya.sources.store import TableStore
from griya.sources.tables import read_with_inferred_schema, table_path

# The result tables: test metrics, best parameters, cleaning audit, feature importance, run history.
MODEL, PARAMETER, DATA, IMPORTANCE, HISTORY = RESULT_TABLES = (
    "Model",
    "Parameter",
    "Data",
    "Importance",
    "Riwayat",
)


class ResultStore(TableStore):
    """A store that accepts only the ``RESULT_TABLES``."""

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        if unknown := sorted(set(tables) - set(RESULT_TABLES)):
            raise ValueError(
                f"Unknown result tables {unknown}; choose from {RESULT_TABLES}."
            )
        super().publish(tables)


class QuarantineStore(TableStore):
    """A store for quarantined rows. They are sparse in their source, so they are rebalanced to avoid small files."""

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        super().publish({name: df.hint("rebalance") for name, df in tables.items()})


@dataclass(frozen=True)
class Workspace:
    """The stores under one output directory."""

    spark: SparkSession
    root: str

    @property
    def snapshots(self) -> SnapshotStore:
        """Store for the listings collected from crawled pages."""
        return SnapshotStore(self.spark, f"{self.root}/snapshots")

    @property
    def reports(self) -> TableStore:
        """Store for the reports of the last collection run: ``refused_snapshots`` and ``quotas``."""
        return TableStore(self.spark, f"{self.root}/reports")

    @property
    def quarantine(self) -> QuarantineStore:
        """Store for rows quarantined for inspection, with one table per category."""
        return QuarantineStore(self.spark, f"{self.root}/quarantine")

    @property
    def current(self) -> TableStore:
        """Store for the latest state of every advert."""
        return TableStore(self.spark, f"{self.root}/current")

    @property
    def datasets(self) -> TableStore:
        """Store for the paired training datasets, ``baseline`` and ``engineered``."""
        return TableStore(self.spark, f"{self.root}/datasets")

    @property
    def results(self) -> ResultStore:
        """Store for the result tables."""
        return ResultStore(self.spark, f"{self.root}/results")

    @property
    def score_folder(self) -> str:
        """Directory for the cross-validation scores of the candidates evaluated so far."""
        return f"{self.root}/scores"

    @property
    def model_folder(self) -> str:
        """Directory for the boosted model trained on engineered features."""
        return f"{self.root}/model"


def read_datasets(
    spark: SparkSession, folder: str, quarantine: QuarantineStore | None = None
) -> DatasetPair:
    """Read the dataset pair in ``folder`` from two ``*_dataset`` tables, CSV, or a dataset store's latest version.

    A CSV pair is two directories, or two plain or compressed files, named ``baseline`` and ``engineered``.
    Overlong CSV records are written to ``quarantine`` if it is given; otherwise they fail the job.
    """
    for suffix in ("", *deliveries.ENDINGS.values()):
        if files.exists(spark, f"{folder}/baseline{suffix}"):
            paths = (f"{folder}/{name}{suffix}" for name in DatasetPair._fields)
            return DatasetPair(
                *(csv_folders.read_dataset(spark, path, quarantine) for path in paths)
            )
    if files.exists(spark, table_path(folder, "baseline_dataset")):
        return DatasetPair(
            *(
                read_with_inferred_schema(spark, folder, f"{name}_dataset")
                for name in DatasetPair._fields
            )
        )
    return DatasetPair(*TableStore(spark, folder).read_together(*DatasetPair._fields))
