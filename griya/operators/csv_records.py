"""Parse CSV files into rows, using each file's own header and preserving record numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from griya.functions import csv_text
from griya.functions.sql import constant, let, literal, quote_identifier, struct
from griya.operators.frames import (
    with_columns,
    join_lookup,
    project,
    repartition_small_input,
    summarize,
)
from griya.operators.ranking import running_total
from griya.schema import LISTING_COLUMNS, REQUIRED_COLUMNS, SOURCE_COLUMNS, DataError
from griya.sources.scratch import store

# Files up to this size are loaded as a single value. It also caps record size, so every record fits in a task.
MAX_RECORD_BYTES = 32 * 1024 * 1024


def _header_layout(header_record: str, columns: Sequence[str]) -> str:
    """Build an expression for a header's field count and the index of each of ``columns`` (-1 if absent)."""
    column_names = constant(columns, "array<string>")
    layout = struct(
        width="size(header)",
        cell_of=f"transform({column_names}, name -> int(array_position(header, name)) - 1)",
    )
    return let("header", csv_text.split_fields(header_record), layout)


def parse_file_bodies(
    files: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Split each file's ``body`` into one row per data record, with ``layout``, ``record_no`` and ``record``."""
    keys = [name for name in files.columns if name != "body"]
    split_df = project(files, *keys, records=csv_text.records("body"))
    layout_df = with_columns(
        split_df, layout=_header_layout("get(records, 0)", columns)
    )
    numbered_df = layout_df.selectExpr(
        *keys, "layout", "posexplode_outer(records) AS (record_no, record)"
    )
    return with_columns(
        numbered_df.filter("record_no > 0"), record_no="bigint(record_no)"
    )


def parse_lines(
    lines: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse a text scan that splits files across tasks, with the same grammar and output as ``parse_file_bodies``.

    Raises ``DataError`` if a record exceeds ``max_record_bytes``, which a stray opening quote can cause.
    """
    order_cols = ["block_start", "line_id"]
    file_keys = ["file_path"]
    indexed_df = project(
        lines,
        "_metadata.file_path",
        block_start="_metadata.file_block_start",
        line_id="monotonically_increasing_id()",
        line="value",
    )
    flagged_df = _with_record_starts(store(indexed_df)).filter(
        "NOT (begins AND line IN ('', '\\r'))"
    )
    numbered_df = running_total(
        store(flagged_df), "begun", "int(begins)", order_cols, file_keys
    )
    sizes_df = summarize(
        numbered_df, [*file_keys, "begun"], size="sum(line_bytes + 1) - 1"
    )
    if oversized := sizes_df.filter(f"size > {max_record_bytes}").first():
        raise DataError(
            f"Record {oversized.begun - 1} of {oversized.file_path} has {oversized.size} bytes; is a quote unclosed?"
        )
    record_expr = f"array_join(array_sort(collect_list(struct({', '.join(order_cols)}, line))).line, '\\n')"
    trailing_cr = literal(r"\r\z")
    records_df = store(
        summarize(
            numbered_df,
            [*file_keys, "begun"],
            record=f"regexp_replace({record_expr}, {trailing_cr}, '')",
        )
    )
    headers_df = project(
        records_df.filter("begun = 1"),
        *file_keys,
        layout=_header_layout("record", columns),
    )
    joined_df = join_lookup(
        records_df.filter("begun > 1"), headers_df, file_keys, spread_by="begun"
    )
    return project(
        joined_df, *file_keys, "layout", record_no="begun - 1", record="record"
    )


def _with_record_starts(lines: DataFrame) -> DataFrame:
    """Add ``begins``: true if a line starts a record, false if it continues a quoted field.

    Each line toggles, preserves or resets the quote state, and so does any sequence of lines. State
    transitions are therefore accumulated within each file block first, then across blocks. The last
    quote in a file cannot be closed, so it never opens a field.
    """
    block_keys = ["file_path", "block_start"]
    block_window = "PARTITION BY file_path, block_start ORDER BY line_id"
    file_window = "PARTITION BY file_path ORDER BY block_start"
    is_first_line = f"block_start = 0 AND row_number() OVER ({block_window}) = 1"
    stripped_df = with_columns(
        lines,
        line=f"if({is_first_line}, {csv_text.strip_byte_order_mark('line')}, line)",
    )
    end_states_df = with_columns(
        stripped_df,
        closed=csv_text.ends_in_quote("line", False),
        opened=csv_text.ends_in_quote("line", True),
    )
    transitions_df = with_columns(
        end_states_df,
        flips="int(closed AND NOT opened)",
        reset="if(closed = opened, int(closed), NULL)",
    )
    cumulative_df = with_columns(
        _accumulate_quote_state(transitions_df, block_window),
        flips_before=f"lag(flips, 1, 0) OVER ({block_window})",
        reset_before=f"lag(reset) OVER ({block_window})",
    )
    blocks_df = summarize(
        cumulative_df,
        block_keys,
        flips="max_by(flips, line_id)",
        reset="max_by(reset, line_id)",
        last_quote="""max(if(contains(line, '"'), struct(block_start, line_id), NULL))""",
    )
    entry_states_df = project(
        _accumulate_quote_state(blocks_df, file_window),
        *block_keys,
        entry=f"lag(coalesce(reset, flips), 1, 0) OVER ({file_window})",
        last_quote="max(last_quote) OVER (PARTITION BY file_path)",
    )
    in_quote = "coalesce(reset_before, entry + flips_before) % 2 = 1 AND struct(block_start, line_id) <= last_quote"
    return project(
        cumulative_df.join(entry_states_df, block_keys),
        *lines.columns,
        line_bytes="octet_length(line)",
        begins=f"({in_quote}) IS NOT TRUE",
    )


def _accumulate_quote_state(transitions: DataFrame, window: str) -> DataFrame:
    """Replace each row's ``flips`` and ``reset`` with their cumulative values over ``window``."""
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    flip_counts_df = with_columns(transitions, flips=f"sum(flips) {running_window}")
    return with_columns(
        flip_counts_df,
        reset=f"pmod(last(reset - flips) IGNORE NULLS {running_window} + flips, 2)",
    )


def to_columns(
    records: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Parse records into ``columns`` using their layout, and flag those with too many fields as ``overlong``."""
    keys = [name for name in records.columns if name not in ("layout", "record")]
    field_exprs = {
        quote_identifier(name): f"get(cells, layout.cell_of[{i}])"
        for i, name in enumerate(columns)
    }
    parsed_df = with_columns(records, cells=csv_text.values("record"))
    return project(
        parsed_df,
        *keys,
        **field_exprs,
        overlong="size(cells) > layout.width",
        layout="layout",
        record="record",
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    """Drop overlong records, whose fields may be misaligned with the header, and the parsing columns."""
    return records.filter("NOT overlong").drop("overlong", "layout", "record")


def overlong(records: DataFrame) -> DataFrame:
    """Return the raw records that have more fields than their header."""
    return records.filter("overlong").drop("overlong", "layout", *SOURCE_COLUMNS)


def find_missing_columns(records: DataFrame) -> list[str]:
    """Return the source columns that are missing from every record's header."""
    presence_exprs = {
        name: f"bool_or(layout.cell_of[{i}] >= 0)"
        for i, name in enumerate(SOURCE_COLUMNS)
    }
    return [
        name
        for name, is_present in project(records, **presence_exprs)
        .first()
        .asDict()
        .items()
        if not is_present
    ]


def validate_files(files: DataFrame, strict: bool = False) -> DataFrame:
    """Report each file's missing required columns, whether it can be resumed, and its record counts.

    In ``strict`` mode, raises ``DataError`` if any file lacks a required column.
    """
    keys = [name for name in files.columns if name != "body"]
    split_df = project(
        repartition_small_input(files, *keys), *keys, records=csv_text.records("body")
    )
    headers_df = with_columns(
        split_df,
        header=f"coalesce({csv_text.split_fields('get(records, 0)')}, array())",
    )
    required = constant(sorted(REQUIRED_COLUMNS), "array<string>")
    report_df = project(
        headers_df,
        *keys,
        missing_columns=f"array_join(array_except({required}, header), ',')",
        resumable=f"header = {constant(LISTING_COLUMNS, 'array<string>')}",
        n_records="greatest(size(records) - 1L, 0L)",
        overlong_records=f"bigint(size(filter(records, line -> size({csv_text.split_fields('line')}) > size(header))))",
    )
    if strict and (invalid_file := report_df.filter("missing_columns <> ''").first()):
        file_label = ", ".join(f"{key} {invalid_file[key]}" for key in keys)
        raise DataError(
            f"The file with {file_label} lacks the required columns {invalid_file.missing_columns}."
        )
    return report_df
