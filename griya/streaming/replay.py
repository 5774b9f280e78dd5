"""Backfill by replaying an archived table through a stream in the order it was stored."""

import math
import time
from collections.abc import Callable
from itertools import batched

from pyspark.sql import DataFrame

from griya.operators.frames import estimate_size_bytes, estimate_parallelism
from griya.sources import files
from griya.sources.scratch import create_scratch_folder
from griya.streaming.runner import Stream, read_parquet_stream

NUM_DELIVERIES = 3
BATCH_BYTES = 16 << 30

_FILE_BYTES = 128 << 20


def replay(
    table: DataFrame,
    key: str,
    build_stream: Callable[[DataFrame], Stream],
    deliveries: int = NUM_DELIVERIES,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay the table in ascending ``key`` order through the stream from ``build_stream``, and return its result.

    The table is written once, range-partitioned by ``key``, and the files are delivered with increasing
    modification times. The stream can then split a delivery into micro-batches of at most ``batch_bytes``
    (or a single file) while preserving their order. It restarts from its checkpoint for each delivery.
    ``table`` must be file-backed, since its estimated size determines the number of files to write.
    """
    spark = table.sparkSession
    scratch_dir = create_scratch_folder(table.sparkSession, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    landing_dir = f"{scratch_dir}/inbox"
    partitions_by_size = math.ceil(
        estimate_size_bytes(table) / min(_FILE_BYTES, batch_bytes / 2)
    )
    table.repartitionByRange(
        max(deliveries, partitions_by_size, estimate_parallelism(table)), key
    ).write.parquet(staging_dir)
    part_files = files.glob_paths(spark, staging_dir, "part-*")
    # Sort by length first, because part numbers can exceed their five-digit padding.
    files_with_mtime = enumerate(
        sorted(part_files, key=lambda name: (len(name), name)),
        start=int(time.time() * 1000) - len(part_files),
    )

    files.make_folder(spark, landing_dir)
    stream = build_stream(
        read_parquet_stream(
            spark, landing_dir, table.schema, bytes_per_batch=batch_bytes
        )
    )
    for delivery in batched(files_with_mtime, math.ceil(len(part_files) / deliveries)):
        for modified_ms, name in delivery:
            files.move_with_mtime(
                spark, f"{staging_dir}/{name}", f"{landing_dir}/{name}", modified_ms
            )
        stream.catch_up()
    return stream.result()
