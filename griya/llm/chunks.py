"""Helpers for applying vectorized functions to a corpus in size-bounded chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from griya.functions.sql import quote_identifier
from griya.llm.texts import TextBuffer
from griya.operators.frames import project, summarize

# Small enough for a chunk's arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 16

_TEXT_LENGTH_ORDER = "struct(octet_length(text), xxhash64(text))"


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text").where(
        "doc_id IS NOT NULL"
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", preferring: str = _TEXT_LENGTH_ORDER
) -> DataFrame:
    """Keep the row with the highest ``preferring`` value for each id. Supports columns of any type."""
    packed = project(df, id=id_column, row="struct(*)", merit=preferring)
    return summarize(packed, ["id"], row="max_by(row, merit)").select("row.*")


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    by: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df`` and return its output columns as a DataFrame."""
    output_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, by, size):
            yield pa.record_batch(list(func(chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def annotate(
    docs: DataFrame,
    func: Callable[[TextBuffer], Sequence],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns of every row, followed by the columns that ``func`` derives from its text.

    A derived column replaces a ``keep`` column of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough_columns = [
        quote_identifier(name)
        for name in keep
        if name.lower() not in derived_schema.fieldNames()
    ]
    aliased_columns = [
        f"{name} AS kept_{i}" for i, name in enumerate(passthrough_columns)
    ]
    output_schema = StructType(
        [*docs.selectExpr(*passthrough_columns).schema, *derived_schema]
    )
    input_df = docs.selectExpr(*aliased_columns, "string(text) AS text")
    return map_chunks(
        input_df,
        lambda chunk: [*chunk.columns[:-1], *func(TextBuffer.of(chunk))],
        output_schema,
    )


def annotate_with_row_struct(
    docs: DataFrame, func: Callable[[TextBuffer], Sequence], schema: str
) -> DataFrame:
    """Pack each row into a ``row`` struct and append the columns that ``func`` derives from its text."""
    packed = docs.selectExpr("struct(*) AS row")
    output_schema = StructType([*packed.schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with_text = (
            batch.append_column("text", batch["row"].field("text").cast(pa.binary()))
            for batch in batches
        )
        for chunk in iter_chunks(with_text):
            yield pa.record_batch(
                [chunk["row"], *func(TextBuffer.of(chunk))], schema=arrow_schema
            )

    return packed.mapInArrow(process_partition, output_schema)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], by: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about ``size`` bytes in the ``by`` column."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[by]).fill_null(0).to_numpy()) // size
        )
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
