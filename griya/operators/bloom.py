"""A Bloom filter using Spark built-ins, for splitting a table by an arbitrarily large key set without a shuffle."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from griya.functions.sql import array
from griya.operators.frames import project, summarize

# Blocked Bloom filter: each block is a 4 KB Spark bitmap, and all bits for a key fall in one block.
_POSITION_BITS = 15
_NUM_HASHES = 4
_BITS_PER_KEY = 16

# 64 MB. The false positive rate is about 1 in 400 for up to 33 million keys, and rises gradually beyond that.
MAX_BITMAPS = 1 << 14


def _bitmap_index(key: str, num_bitmaps: int) -> str:
    return f"pmod(xxhash64({key}, 0), {num_bitmaps})"


def _bit_positions(key: str) -> list[str]:
    mask = (1 << _POSITION_BITS) - 1
    return [
        f"(shiftright(xxhash64({key}), {hash_index * _POSITION_BITS}) & {mask})"
        for hash_index in range(_NUM_HASHES)
    ]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the ``key`` column with ``size`` bitmaps. Only non-empty bitmaps are stored."""

    key: str
    size: int
    bitmaps: DataFrame

    @classmethod
    def of(
        cls, keys: DataFrame, expected: int, max_bitmaps: int = MAX_BITMAPS
    ) -> "BloomFilter":
        """Build a filter from a single-column DataFrame, sized for ``expected`` keys and capped at ``max_bitmaps``."""
        [key] = keys.columns
        num_bitmaps = min(
            max_bitmaps,
            max(1, math.ceil(expected * _BITS_PER_KEY / (1 << _POSITION_BITS))),
        )
        positions = project(
            keys,
            _bitmap_no=_bitmap_index(key, num_bitmaps),
            position=f"explode({array(_bit_positions(key))})",
        )
        bitmaps = summarize(
            positions, ["_bitmap_no"], _bitmap="bitmap_construct_agg(position)"
        )
        return cls(
            key,
            num_bitmaps,
            keys.sparkSession.createDataFrame(bitmaps.toArrow(), bitmaps.schema),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key is definitely absent from the filter and rows whose key may be present."""
        bit_checks = (
            f"bit_get(int(conv(hex(substring(_bitmap, int({bit} div 8) + 1, 1)), 16, 10)), int({bit} % 8)) = 1"
            for bit in _bit_positions(self.key)
        )
        might_contain = F.expr(
            " AND ".join(
                [f"_bitmap_no = {_bitmap_index(self.key, self.size)}", *bit_checks]
            )
        )
        bitmaps = F.broadcast(self.bitmaps)
        return df.join(bitmaps, might_contain, "left_anti"), df.join(
            bitmaps, might_contain, "left_semi"
        )
