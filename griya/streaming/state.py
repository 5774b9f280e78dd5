"""Streaming deduplication state: tracks which keys a stream has seen."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from griya.operators.frames import with_columns, first_per_key, union_by_name
from griya.session import temporary_conf_defaults

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for streams started in this context, unless a state store provider is already configured.

    Keys never expire, so the state would eventually outgrow the heap. A stream copies the session
    config when it starts, so the session's original config is restored on exit.
    """
    return temporary_conf_defaults(
        spark, {} if spark.conf.get(STATE_STORE_SETTING, None) else ROCKSDB_SETTINGS
    )


def with_new_key_markers(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stream's rows plus one marker row per key, emitted in the micro-batch where it first appears.

    The state holds only a hash of each key and never expires. Hashes are deduplicated map-side
    before the shuffle, so hot keys do not cause skew.
    """

    def deduplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch({"_key": pc.unique(batch["_key"])}) for batch in batches
        )

    keyed = with_columns(
        stream, _key=f"unhex(sha2(to_json(struct({', '.join(keys)})), 256))"
    ).drop(*keys)
    new_keys = (
        keyed.select("_key")
        .mapInArrow(deduplicate_keys, "_key binary")
        .dropDuplicates(["_key"])
    )
    return union_by_name(
        [with_columns(keyed, _is_mark="false"), with_columns(new_keys, _is_mark="true")]
    )


def get_first_occurrences(batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the first row by ``order`` for each key marked by ``with_new_key_markers``, in a single aggregation."""
    first_rows = first_per_key(
        batch, ["_key"], ["_is_mark", *order], _is_new="bool_or(_is_mark)"
    )
    return first_rows.filter("_is_new").drop("_key", "_is_mark", "_is_new")
