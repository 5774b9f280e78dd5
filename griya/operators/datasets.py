"""Paired training datasets that describe the same houses by coordinates or by engineered features."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from griya.functions.sql import case_when, literal, quote_identifier
from griya.operators.frames import with_columns, project
from griya.schema import (
    COORDINATES,
    DATASET_COLUMNS,
    FACILITIES,
    LOCATION,
    RATIOS,
    DataError,
    id_columns,
)


class DatasetPair(NamedTuple):
    """The baseline and engineered datasets, with their id columns as the join key."""

    baseline: DataFrame
    engineered: DataFrame


@dataclass(frozen=True)
class FeatureGroups:
    """The optional feature groups to include in the datasets."""

    carport: bool = False
    facilities: bool = False
    condition: bool = False
    ratios: bool = False

    def _columns_without(self, *excluded: str) -> list[str]:
        optional_groups = {
            ("carport",): self.carport,
            FACILITIES: self.facilities,
            ("kondisi_properti",): self.condition,
            RATIOS: self.ratios,
        }
        drop_cols = {
            *excluded,
            *(
                name
                for group, enabled in optional_groups.items()
                if not enabled
                for name in group
            ),
        }
        return [name for name in DATASET_COLUMNS if name not in drop_cols]

    @property
    def baseline_columns(self) -> list[str]:
        """Columns of the baseline dataset, which represents location as coordinates."""
        return self._columns_without(*LOCATION, *RATIOS)

    @property
    def engineered_columns(self) -> list[str]:
        """Columns of the engineered dataset, which represents location as district and distance."""
        return self._columns_without(*COORDINATES)


ALL_GROUPS = FeatureGroups(carport=True, facilities=True, condition=True, ratios=True)


def build_dataset_pair(listings: DataFrame, groups: FeatureGroups) -> DatasetPair:
    """Build both datasets from clean listings, excluding address, URL and audit columns."""
    id_cols = id_columns(listings.columns)
    return DatasetPair(
        baseline=listings.select(*id_cols, *groups.baseline_columns),
        engineered=listings.select(*id_cols, *groups.engineered_columns),
    )


def compare_datasets(datasets: DatasetPair) -> DataFrame:
    """Full outer join the datasets into one row per house, adding ``problem`` and ``differing_columns``.

    ``problem`` is null if the house is in both datasets and its shared columns match under null-safe equality.
    """
    id_cols = id_columns(datasets.baseline.columns)
    if not id_cols or id_cols != id_columns(datasets.engineered.columns):
        raise DataError("Both datasets need the same id columns to pair their rows.")
    baseline_only_cols = [
        name
        for name in datasets.baseline.columns
        if name not in datasets.engineered.columns
    ]
    shared_cols = [
        name
        for name in datasets.baseline.columns
        if name not in (*id_cols, *baseline_only_cols)
    ]
    baseline_df, engineered_df = (
        project(df, *id_cols, **{side: "struct(*)"})
        for side, df in datasets._asdict().items()
    )
    diff_exprs = [
        f"if(baseline.{quote_identifier(c)} <=> engineered.{quote_identifier(c)}, NULL, {literal(c)})"
        for c in shared_cols
    ]
    compared_df = with_columns(
        baseline_df.join(engineered_df, id_cols, "full"),
        unequal=f"concat_ws(',', {', '.join(diff_exprs) or 'NULL'})",
    )
    problem_conditions = {
        "only_baseline": "engineered IS NULL",
        "only_engineered": "baseline IS NULL",
        "differs": "unequal <> ''",
    }
    return project(
        compared_df,
        *id_cols,
        *(
            f"engineered.{quote_identifier(name)}"
            for name in datasets.engineered.columns
            if name not in id_cols
        ),
        *(f"baseline.{quote_identifier(name)}" for name in baseline_only_cols),
        problem=case_when(problem_conditions),
        differing_columns="if(baseline IS NULL OR engineered IS NULL, NULL, unequal)",
    )


def find_mismatches(comparison: DataFrame, strict: bool = False) -> DataFrame:
    """Return the mismatched rows from ``compare_datasets``. In ``strict`` mode, any mismatch raises ``DataError``."""
    mismatches_df = comparison.filter("problem IS NOT NULL").select(
        *id_columns(comparison.columns), "problem", "differing_columns"
    )
    if strict and (example := mismatches_df.first()):
        raise DataError(
            f"The two datasets are not aligned, for example at {example.asDict()}."
        )
    return mismatches_df
