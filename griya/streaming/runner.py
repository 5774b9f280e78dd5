"""Streaming sources, sinks and query execution.

Each stream stores its checkpoint next to its output, so restarting it with the same output directory
resumes it without losing or duplicating rows.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from griya.sources.batches import BatchStore
from griya.streaming.state import use_rocksdb_state_store

_ROWS = "rows"


@dataclass(frozen=True)
class Stream:
    """A streaming query that is ready to start, with a function that reads its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Run in the background until stopped."""
        with use_rocksdb_state_store(self.spark):
            return self.writer.trigger(processingTime=every).start()

    def catch_up(self) -> None:
        """Process all currently available input, then stop."""
        with use_rocksdb_state_store(self.spark):
            query = self.writer.trigger(availableNow=True).start()
        query.awaitTermination()


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with a declared schema.

    Either limit splits a backlog into micro-batches, which read the files in modification time order.
    """
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    options = {name: limit for name, limit in limits.items() if limit is not None}
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def _create_checkpointed_writer(df: DataFrame, output_dir: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")


def for_each_batch(
    df: DataFrame, output_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch to ``process_batch``, which must be idempotent."""
    return _create_checkpointed_writer(df, output_dir).foreachBatch(process_batch)


def append_to_files(df: DataFrame, output_dir: str) -> Stream:
    """Append a stream to a Parquet table. The file sink's metadata log guarantees exactly-once output."""
    spark = df.sparkSession
    output_path = f"{output_dir}/{_ROWS}"
    writer = (
        _create_checkpointed_writer(df, output_dir)
        .format("parquet")
        .option("path", output_path)
    )
    return Stream(
        spark, writer, lambda: spark.read.schema(df.schema).parquet(output_path)
    )


def append_batches(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_types: Mapping[str, str],
    output_dir: str,
) -> Stream:
    """Apply ``transform`` to each micro-batch and append the result to a store, for batch-only operations.

    The store commits each batch id with its rows, so a replayed batch only restores the stream's state.
    """
    store = BatchStore(df.sparkSession, output_dir)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.contents().last_append:
            store.append(
                {_ROWS: transform(batch).select(*output_types)}, number=batch_id
            )
        else:
            batch.write.format("noop").mode("append").save()

    return Stream(
        store.spark,
        for_each_batch(df, output_dir, append_batch),
        lambda: store.read(_ROWS, output_types),
    )
