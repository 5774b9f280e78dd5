"""Row numbers and running totals over groups of any size, including the whole table.

A window function sends each group to one task. This module instead range-partitions rows into similarly
sized blocks using sampled boundaries, runs the window per block, and adds an offset for groups that
span a boundary. Only the sampled keys and one total per block are collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.functions.sql import array, constant, struct
from griya.operators.frames import with_columns, summarize

BLOCK_ROWS = 25_000
_BLOCKS_PER_PARTITION = 8
_SAMPLES_PER_BLOCK = 20


def number_rows(
    rows: DataFrame,
    name: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    row_count: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a 1-based row number within each group; see ``running_total``."""
    return running_total(
        rows, name, "1", order, by, row_count=row_count, block_rows=block_rows
    )


def running_total(
    rows: DataFrame,
    name: str,
    weight: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    *,
    row_count: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the cumulative sum of the integer ``weight`` within each group, including the current row.

    ``by`` and ``order`` must be non-null integer, boolean or string expressions, and ``order`` must
    have no ties within a group. ``rows`` is read up to four times, three of them for these columns
    only, so pass a scan or a materialized result. Providing ``row_count`` saves one pass.
    """
    key = struct(**{f"k{i}": expr for i, expr in enumerate([*by, *order])})
    keys = rows.selectExpr(f"{key} AS key")
    boundaries = _sample_boundaries(
        keys, rows.count() if row_count is None else row_count, block_rows
    )
    boundary_array = constant(
        [
            {f"k{i}": value for i, value in enumerate(boundary)}
            for boundary in boundaries
        ],
        f"array<{keys.dtypes[0][1]}>",
    )
    with_blocks = _with_block_id(rows, key, boundary_array, len(boundaries))

    def in_boundary_group(index: str) -> str:
        return " AND ".join(
            [
                f"{expr} = get({boundary_array}, {index}).k{i}"
                for i, expr in enumerate(by)
            ]
            or ["true"]
        )

    total = f"""sum({weight}) OVER (
        PARTITION BY {", ".join([*by, "_block"])} ORDER BY {", ".join(order)} ROWS UNBOUNDED PRECEDING)"""
    if boundaries:
        tail_totals = summarize(
            with_blocks,
            ["_block"],
            weight=f"sum(if({in_boundary_group('_block')}, {weight}, 0))",
        )
        offsets = constant(
            _compute_block_offsets(
                [b[: len(by)] for b in boundaries], dict(tail_totals.collect())
            ),
            "array<bigint>",
        )
        total += f" + if({in_boundary_group('_block - 1')}, get({offsets}, _block), 0)"
    return with_columns(with_blocks, **{name: total}).drop("_block")


def balanced_block_rows(rows: DataFrame, row_count: int) -> int:
    """Choose a ``block_rows`` that gives each shuffle partition several blocks, even for small inputs."""
    block_count = _BLOCKS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return min(BLOCK_ROWS, max(_SAMPLES_PER_BLOCK, row_count // block_count))


def _sample_boundaries(keys: DataFrame, row_count: int, block_rows: int) -> list[tuple]:
    """Sample ascending keys at which new blocks begin. Even spacing is faster but does not change the result."""
    spark = keys.sparkSession
    partition_count = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    block_count = min(
        math.ceil(row_count / block_rows), _BLOCKS_PER_PARTITION * partition_count
    )
    if block_count <= 1:
        return []
    fraction = min(1.0, _SAMPLES_PER_BLOCK * block_count / row_count)
    sample = sorted(tuple(row.key) for row in keys.sample(fraction, seed=0).collect())
    step = max(1, len(sample) // block_count)
    return sample[step::step]


def _with_block_id(
    rows: DataFrame, key: str, boundary_array: str, boundary_count: int
) -> DataFrame:
    """Add ``_block``, the number of boundaries <= ``key``, using a binary search that inlines the array only once."""
    strides = array(
        str(1 << bit) for bit in reversed(range(max(1, boundary_count.bit_length())))
    )
    step = f"_passed + if(get({boundary_array}, _passed + _stride - 1) <= {key}, _stride, 0)"
    return with_columns(
        rows, _block=f"aggregate({strides}, 0, (_passed, _stride) -> {step})"
    )


def _compute_block_offsets(
    boundary_groups: list[tuple], tail_totals: dict[int, int]
) -> list[int]:
    """Return each block's offset: the total its first group accumulated in preceding blocks."""
    offsets = [0]
    for block, group in enumerate(boundary_groups):
        spans_block = block > 0 and boundary_groups[block - 1] == group
        offsets.append(
            tail_totals.get(block, 0) + (offsets[block] if spans_block else 0)
        )
    return offsets
