"""A distributed count-min sketch whose size scales with its input.

Counters are grouped into blocks, and a key maps to the same block in every row of the sketch.
The blocks are stored as a DataFrame, so a lookup is a single join and no task holds more than one shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from griya.llm.chunks import build_list_array
from griya.operators.frames import with_columns, join_skewed, project

# Counters saturate at this value, so an estimate of MAX_COUNT means "at least this many".
MAX_COUNT = 127

_DEPTH = 3
_CELL_BITS = 6
_WIDTH = 1 << _CELL_BITS
_KEY_BITS = _DEPTH * _CELL_BITS
_MAX_SHARD_BLOCKS = 1 << 13
_KEYS_PER_PARTIAL_SKETCH = 1 << 21


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch stored in ``blocks``, with one row per non-empty ``block`` and its one-byte ``counters``."""

    blocks: DataFrame
    block_count: int

    def estimate(self, df: DataFrame, key: str) -> DataFrame:
        """Add an ``estimate`` column with each key's approximate count. Values below ``MAX_COUNT`` never undercount."""
        cells = [
            f"int(shiftright({key}, {row * _CELL_BITS}) & {_WIDTH - 1}) + {row * _WIDTH}"
            for row in range(_DEPTH)
        ]
        counters = ", ".join(
            f"ascii(string(substring(counters, {cell} + 1, 1)))" for cell in cells
        )
        joined = join_skewed(
            with_columns(df, block=_block_index(key, self.block_count)),
            self.blocks,
            ["block"],
            "left",
        )
        return with_columns(joined, estimate=f"coalesce(least({counters}), 0)").drop(
            "block", "counters"
        )


def build_sketch(
    df: DataFrame, key: str, keys_per_counter: float = 0.25
) -> CountMinSketch:
    """Build a count-min sketch of ``key``, whose values must be 64-bit hashes. Scans ``df`` twice.

    Each input partition builds its own sparse partial sketch, and these are merged by shard.
    At the default load factor, about 1% of the keys that occur once are overestimated.
    """
    block_count = max(1, math.ceil(df.count() / keys_per_counter / _WIDTH))
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks_per_shard = min(
        _MAX_SHARD_BLOCKS, math.ceil(block_count / shuffle_partitions)
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(batch["address"].to_numpy())
            if sum(map(len, buffer)) >= _KEYS_PER_PARTIAL_SKETCH:
                yield _build_partial_sketch(np.concatenate(buffer), blocks_per_shard)
                buffer = []
        if buffer:
            yield _build_partial_sketch(np.concatenate(buffer), blocks_per_shard)

    def merge_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((blocks_per_shard, _DEPTH, _WIDTH), np.int64)
        for batch in batches:
            addresses, counts = (
                batch[name].flatten().to_numpy().astype(np.int64)
                for name in ("addresses", "counts")
            )
            for row in range(_DEPTH):
                cells = ((addresses >> _KEY_BITS) * _DEPTH + row) * _WIDTH + (
                    addresses >> row * _CELL_BITS
                ) % _WIDTH
                np.add.at(counters.reshape(-1), cells, counts)
        used_blocks = np.flatnonzero(counters.any(axis=(1, 2)))
        packed = [
            block.tobytes()
            for block in np.minimum(counters[used_blocks], MAX_COUNT).astype(np.uint8)
        ]
        yield pa.record_batch(
            {
                "block": shard_key[0].as_py() * blocks_per_shard + used_blocks,
                "counters": packed,
            }
        )

    address = f"shiftleft({_block_index(key, block_count)}, {_KEY_BITS}) | ({key} & {(1 << _KEY_BITS) - 1})"
    partial_sketches = project(df, address=address).mapInArrow(
        sketch_partition, "shard bigint, addresses array<int>, counts array<tinyint>"
    )
    return CountMinSketch(
        partial_sketches.groupBy("shard").applyInArrow(
            merge_shard, "block bigint, counters binary"
        ),
        block_count,
    )


def _block_index(key: str, block_count: int) -> str:
    return f"shiftrightunsigned({key}, {_KEY_BITS}) % {block_count}"


def _build_partial_sketch(
    addresses: np.ndarray, blocks_per_shard: int
) -> pa.RecordBatch:
    """Count addresses and return one row per shard. An address encodes a block and one cell per sketch row."""
    addresses, counts = np.unique(addresses, return_counts=True)
    shard_ids, local_addresses = np.divmod(addresses, blocks_per_shard << _KEY_BITS)
    shards, starts = np.unique(shard_ids, return_index=True)
    offsets = np.append(starts, len(addresses))
    return pa.record_batch(
        {
            "shard": shards,
            "addresses": build_list_array(local_addresses.astype(np.int32), offsets),
            "counts": build_list_array(
                np.minimum(counts, MAX_COUNT).astype(np.int8), offsets
            ),
        }
    )
