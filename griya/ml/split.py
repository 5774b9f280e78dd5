"""Seeded train/test split and cross-validation fold assignment."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from griya.functions.numbers import is_positive
from griya.operators.frames import with_columns
from griya.operators.ranking import number_rows
from griya.schema import id_columns

SEED = 42
FOLDS = 5
TEST_FRACTION = Fraction(1, 5)

# Column holding each row's 1-based position in the shuffled order. Test rows come first.
SHUFFLE_KEY = "_draw"


@dataclass(frozen=True)
class DatasetSplit:
    """Rows with a valid price, plus their ``SHUFFLE_KEY`` and ``fold`` (null for test rows)."""

    rows: DataFrame
    n_train: int
    n_test: int
    folds: int

    def fold_size(self, fold: int) -> int:
        """Return the number of rows in a fold. Any remainder goes to the first folds."""
        return len(range(fold, self.n_train, self.folds))


def filter_valid_prices(dataset: DataFrame) -> DataFrame:
    """Keep only rows with a positive, finite price, as required for training."""
    return dataset.filter(is_positive("harga"))


def split_rows(
    dataset: DataFrame, folds: int = FOLDS, seed: int = SEED
) -> DatasetSplit:
    """Hold out 20% of the rows (rounded up) for testing and assign the rest to folds round-robin.

    Rows are shuffled by a seeded hash of their ids. Unlike ``randomSplit``, this gives exact sizes,
    and the same split for every dataset with the same ids on any cluster.
    """
    valid_df = filter_valid_prices(dataset)
    n_rows = valid_df.count()
    n_test = math.ceil(TEST_FRACTION * n_rows)
    id_cols = id_columns(dataset.columns)
    shuffled_df = number_rows(
        valid_df,
        SHUFFLE_KEY,
        [f"xxhash64({seed}L, {', '.join(id_cols)})", *id_cols],
        row_count=n_rows,
    )
    split_df = with_columns(
        shuffled_df,
        fold=f"if({SHUFFLE_KEY} > {n_test}, int(({SHUFFLE_KEY} - {n_test} - 1) % {folds}), NULL)",
    )
    return DatasetSplit(split_df, n_rows - n_test, n_test, folds)
