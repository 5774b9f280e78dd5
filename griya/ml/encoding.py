"""Build a feature matrix from dataset columns: median and mode imputation, then one-hot encoding.

Statistics are computed with Spark aggregations, optionally for several training sets in the same passes.
They are applied as literals in a projection, which needs no join and works on streaming DataFrames.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from griya.functions.numbers import finite_or_null
from griya.functions.sql import array, constant, literal, quote_identifier, struct
from griya.operators.frames import with_columns, project, summarize
from griya.operators.quantiles import SKETCH_ACCURACY, exact_quantiles_by
from griya.schema import ID_TYPES, DataError
from griya.session import run_concurrently

CATEGORY_COLUMNS = ("furnished", "kondisi_properti", "kecamatan")
NON_FEATURE_COLUMNS = (*ID_TYPES, "judul_listing", "harga", "sumber_data")
LOG_TARGET = "log1p(harga)"

# Cap the total cardinality, because one-hot encoding adds a feature per category.
MAX_INDICATORS = 10_000

# In vector metadata, one-hot indicators are named ``<prefix><column>_<index>``.
INDICATOR_PREFIX = "_indicators_"

# Grouping key used when all rows form a single training set.
ALL_ROWS = -1


@dataclass(frozen=True)
class Features:
    """A model's numeric and categorical input columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, columns: Iterable[str]) -> "Features":
        """Classify dataset columns as numeric or categorical, excluding IDs, title, price and source."""
        feature_cols = [name for name in columns if name not in NON_FEATURE_COLUMNS]
        return cls(
            numeric=tuple(
                name for name in feature_cols if name not in CATEGORY_COLUMNS
            ),
            categorical=tuple(
                name for name in CATEGORY_COLUMNS if name in feature_cols
            ),
        )


def fit_medians(
    rows: DataFrame, columns: Sequence[str], by: str = str(ALL_ROWS)
) -> dict[Hashable, dict[str, float]]:
    """Compute each column's exact median per training set, omitting columns with no finite values."""
    if not columns:
        return {}
    quantiles = exact_quantiles_by(
        rows, by, {name: quote_identifier(name) for name in columns}, [0.5]
    )
    return {
        key: {name: median.values[0] for name, median in medians.items()}
        for key, medians in quantiles.items()
    }


def estimate_medians(
    rows: DataFrame, columns: Sequence[str], accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute each column's counts and approximate median in one pass, with rank error at most 1 / ``accuracy``."""
    summaries = array(
        struct(
            feature=literal(name),
            n_values=f"count({finite_or_null(quote_identifier(name))})",
            n_missing=f"count(*) - count({finite_or_null(quote_identifier(name))})",
            median_value=f"percentile_approx({finite_or_null(quote_identifier(name))}, 0.5, {accuracy})",
        )
        for name in columns
    )
    return project(rows, summaries=summaries).selectExpr("inline(summaries)")


def _category_counts(rows: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    pairs = array(struct(name=literal(name), category=name) for name in columns)
    unpivoted_df = rows.selectExpr(f"{by} AS training_set", f"inline({pairs})").filter(
        "category IS NOT NULL"
    )
    return summarize(unpivoted_df, ["training_set", "name", "category"], n="count(*)")


def fit_modes(
    rows: DataFrame, columns: Sequence[str], by: str = str(ALL_ROWS)
) -> dict[Hashable, dict[str, str]]:
    """Compute each column's mode per training set, omitting all-null columns. Ties go to the smallest value."""
    if not columns:
        return {}
    counts_df = _category_counts(rows, columns, by)
    modes_df = summarize(
        counts_df, ["training_set", "name"], mode="min(struct(-n, category)).category"
    )
    modes: dict[Hashable, dict[str, str]] = {}
    for key, name, mode in modes_df.collect():
        modes.setdefault(key, {})[name] = mode
    return modes


def fit_categories(
    rows: DataFrame,
    columns: Sequence[str],
    by: str = str(ALL_ROWS),
    training_sets: int = 1,
) -> dict[Hashable, dict[str, list[str]]]:
    """Collect each column's distinct values per training set, sorted by code point."""
    if not columns:
        return {}
    category_rows = _category_counts(rows, columns, by).take(
        training_sets * MAX_INDICATORS + 1
    )
    if len(category_rows) > training_sets * MAX_INDICATORS:
        raise DataError(
            f"{', '.join(columns)} have more than {MAX_INDICATORS} categories; normalise them first."
        )
    categories: dict[Hashable, dict[str, list[str]]] = {}
    for key, name, category, _ in sorted(category_rows):
        categories.setdefault(key, {column: [] for column in columns})[name].append(
            category
        )
    return categories


def median_filled(column: str, medians: Mapping[str, float]) -> str:
    """Return SQL that imputes null and non-finite values with the median, or NULL if no median was fitted."""
    return (
        f"coalesce({finite_or_null(quote_identifier(column))}, {literal(medians[column])})"
        if column in medians
        else "double(NULL)"
    )


def mode_filled(column: str, modes: Mapping[str, str]) -> str:
    """Return SQL that imputes nulls with the mode, or NULL if no mode was fitted."""
    return (
        f"coalesce({column}, {literal(modes[column])})"
        if column in modes
        else "string(NULL)"
    )


def build_projection_stage(*kept: str, **expressions: str) -> SQLTransformer:
    """Build a stage that selects the ``kept`` columns and named expressions, escaping ``__THIS__`` in literals."""
    select_list = ", ".join(
        [
            *kept,
            *(f"{expression} AS {name}" for name, expression in expressions.items()),
        ]
    )
    escaped = select_list.replace("__THIS__", "\\u005f_THIS__")
    return SQLTransformer(statement=f"SELECT {escaped} FROM __THIS__")


@dataclass(frozen=True)
class Encoding:
    """Imputation values and categories fitted on one training set. Columns with no values are omitted."""

    medians: dict[str, float]
    modes: dict[str, str]
    categories: dict[str, list[str]]

    def restricted_to(self, features: Features) -> "Encoding":
        """Return the encoding for only the columns in ``features``, in that order."""
        return Encoding(
            {
                name: self.medians[name]
                for name in features.numeric
                if name in self.medians
            },
            {
                name: self.modes[name]
                for name in features.categorical
                if name in self.modes
            },
            {
                name: self.categories[name]
                for name in features.categorical
                if name in self.modes
            },
        )

    @property
    def names(self) -> list[str]:
        """Feature names in vector order: numeric features, then one ``column=category`` per indicator."""
        indicators = [
            f"{name}={category}"
            for name, categories in self.categories.items()
            for category in categories
        ]
        return [*self.medians, *indicators]

    def stages(self, spark: SparkSession, output_col: str) -> list[Transformer]:
        """Build standard MLlib stages that add the feature vector ``output_col``. They do not drop ``work_columns``."""
        numeric_cols = self._number_columns
        index_cols = self._index_columns
        indicator_cols = self._indicator_columns
        expressions = {
            numeric_col: median_filled(column, self.medians)
            for numeric_col, column in zip(numeric_cols, self.medians)
        }
        # An unseen category gets the last index, which the encoder drops.
        cardinalities = {
            index_col: len(categories) + 1
            for index_col, categories in zip(index_cols, self.categories.values())
        }
        for index_col, column in zip(index_cols, self.categories):
            expressions[index_col] = (
                f"double(pmod({self._position(column)} - 1, {cardinalities[index_col]}))"
            )
        stages: list[Transformer] = [build_projection_stage("*", **expressions)]
        if index_cols:
            nominal_metadata = (
                {"ml_attr": {"type": "nominal", "num_vals": size}}
                for size in cardinalities.values()
            )
            metadata_df = spark.range(0).select(
                *(
                    F.lit(0.0).alias(i, metadata=m)
                    for i, m in zip(index_cols, nominal_metadata)
                )
            )
            stages.append(
                OneHotEncoder(inputCols=index_cols, outputCols=indicator_cols).fit(
                    metadata_df
                )
            )
        return [
            *stages,
            VectorAssembler(
                inputCols=[*numeric_cols, *indicator_cols], outputCol=output_col
            ),
        ]

    @property
    def work_columns(self) -> list[str]:
        """Intermediate columns added by ``stages``."""
        return [*self._number_columns, *self._index_columns, *self._indicator_columns]

    @property
    def _number_columns(self) -> list[str]:
        return [f"_number_{i}" for i in range(len(self.medians))]

    @property
    def _index_columns(self) -> list[str]:
        return [f"_index_{column}" for column in self.categories]

    @property
    def _indicator_columns(self) -> list[str]:
        return [f"{INDICATOR_PREFIX}{column}" for column in self.categories]

    def with_vector(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the features as a sparse MLlib vector. Unseen categories are encoded as all zeros."""
        return (
            PipelineModel(self.stages(rows.sparkSession, output_col))
            .transform(rows)
            .drop(*self.work_columns)
        )

    def _position(self, column: str) -> str:
        """Return SQL for a value's 1-based index in the fitted categories, or 0 if it is unseen."""
        categories_expr = constant(self.categories[column], "array<string>")
        return (
            f"int(array_position({categories_expr}, {mode_filled(column, self.modes)}))"
        )

    def _indicators(self, column: str) -> str:
        """Return SQL for a column's one-hot array, sliced from a constant array holding a single zero-padded 1."""
        n_categories = len(self.categories[column])
        padded_array = constant(
            [0] * (n_categories - 1) + [1] + [0] * n_categories, "array<double>"
        )
        return f"slice({padded_array}, {n_categories + 1} - {self._position(column)}, {n_categories})"

    def entries(self, rows: DataFrame, *kept: str) -> DataFrame:
        """Return the features in long format: ``kept`` columns, ``feature_no``, ``feature`` and ``feature_value``."""
        numeric_array = f"cast({array(median_filled(name, self.medians) for name in self.medians)} AS array<double>)"
        feature_arrays = ", ".join(
            [numeric_array, *map(self._indicators, self.categories)]
        )
        exploded_df = rows.selectExpr(
            *kept,
            f"posexplode(concat({feature_arrays})) AS (feature_no, feature_value)",
        )
        return with_columns(
            exploded_df,
            feature=f"get({constant(self.names, 'array<string>')}, feature_no)",
        )


def fit_encodings(
    rows: DataFrame, features: Features, by: str, keys: Sequence[int]
) -> dict[int, Encoding]:
    """Fit an encoding for each training set in ``keys``. The SQL expression ``by`` gives each row's key."""
    medians, modes, categories = run_concurrently(
        rows.sparkSession,
        [
            partial(fit_medians, rows, features.numeric, by),
            partial(fit_modes, rows, features.categorical, by),
            partial(fit_categories, rows, features.categorical, by, len(keys)),
        ],
    )
    return {
        key: Encoding(
            medians.get(key, {}), modes.get(key, {}), categories.get(key, {})
        ).restricted_to(features)
        for key in keys
    }


def fit_encoding(rows: DataFrame, features: Features) -> Encoding:
    """Fit a single encoding on all of ``rows``."""
    return fit_encodings(rows, features, str(ALL_ROWS), [ALL_ROWS])[ALL_ROWS]
