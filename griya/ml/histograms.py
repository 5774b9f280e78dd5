"""Executor-side histogram aggregation and residual updates for gradient boosting."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin indices with shape (columns, rows), and the targets for the next tree.
Block = tuple[np.ndarray, np.ndarray]

# For each node in a level: its split column, and the lowest and highest bin routed to the left child.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _assign_nodes(bins: np.ndarray, path: Sequence[Splits]) -> np.ndarray:
    """Route each row through the splits in ``path`` and return its node index, numbered from left to right."""
    n_rows = bins.shape[1]
    row_indices = np.arange(n_rows)
    node_indices = np.zeros(n_rows, np.intp)
    for columns, lows, highs in path:
        row_bins = bins.take((columns * n_rows).take(node_indices) + row_indices)
        # Bin indices are unsigned, so values below the range wrap around and compare as above it.
        row_bins -= lows.astype(bins.dtype).take(node_indices)
        goes_right = row_bins > (highs - lows).astype(bins.dtype).take(node_indices)
        node_indices *= 2
        node_indices += goes_right
    return node_indices


def compute_node_histograms(
    path: Sequence[Splits],
    counted: np.ndarray,
    sizes: Sequence[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Yield per-bin target count, sum and sum of squares for the ``counted`` nodes, concatenated across columns."""
    slot_by_node = np.full(2 ** len(path), -1)
    slot_by_node[counted] = np.arange(len(counted))
    histograms = [np.zeros((3, len(counted) * n_bins)) for n_bins in sizes]
    for bins, targets in blocks:
        slots = slot_by_node.take(_assign_nodes(bins, path))
        row_indices = np.flatnonzero(slots >= 0)
        slots = slots.take(row_indices)
        targets = targets.take(row_indices)
        weights = None, targets, targets * targets
        for column_bins, n_bins, histogram in zip(bins, sizes, histograms):
            flat_indices = slots * n_bins + column_bins.take(row_indices)
            for statistic, weight in zip(histogram, weights):
                statistic += np.bincount(flat_indices, weight, len(statistic))
    yield np.concatenate(
        [histogram.T.reshape(len(counted), -1, 3) for histogram in histograms], axis=1
    )


def update_residuals(
    path: Sequence[Splits], scale: float, by_leaf: np.ndarray, block: Block
) -> Block:
    """Return the block with its targets multiplied by ``scale``, minus each row's leaf value from ``by_leaf``."""
    bins, targets = block
    return bins, scale * targets - by_leaf.take(_assign_nodes(bins, path))
