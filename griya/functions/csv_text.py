"""Parse CSV text into records and fields.

Spark's CSV reader applies one header to all files, cannot number records, and cannot distinguish a
short record from one with empty fields, so input files are parsed with these expressions instead.
"""

from griya.functions.sql import literal

# Field values that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

_BYTE_ORDER_MARK = literal("\ufeff")
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = literal(
    rf"\G(?:\r?\n)*+(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_NEXT_FIELD_PATTERN = literal(r'\G((?:"[^"]*+")*+[^,]*+),')
# Matches a line that ends inside a quoted field. Only a quote at the start of a field opens one.
_UNCLOSED_QUOTE_PATTERN = literal(r'^(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"')


def strip_byte_order_mark(text: str) -> str:
    """Remove the leading byte order mark (BOM) from ``text``, if present."""
    return f"if(startswith({text}, {_BYTE_ORDER_MARK}), substring({text}, 2), {text})"


def records(content: str) -> str:
    """Split a file into records, including the header. Preserve quoted line breaks and skip empty lines."""
    return f"regexp_extract_all({strip_byte_order_mark(content)}, {_RECORD_PATTERN})"


def ends_in_quote(line: str, starts_in_quote: bool) -> str:
    """Check whether a line ends inside a quoted field."""
    return f"concat({literal('\"' * starts_in_quote)}, {line}) RLIKE {_UNCLOSED_QUOTE_PATTERN}"


def split_fields(record: str) -> str:
    """Split a record into unquoted fields without trimming whitespace."""
    unquoted_field = """if(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    quote_aware_split = f"transform(regexp_extract_all(concat({record}, ','), {_NEXT_FIELD_PATTERN}), cell -> {unquoted_field})"
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def values(record: str) -> str:
    """Split a data record into fields, replacing any of ``NULL_VALUES`` with null."""
    null_markers = ", ".join(map(literal, NULL_VALUES))
    return f"transform({split_fields(record)}, value -> if(value IN ({null_markers}), NULL, value))"
