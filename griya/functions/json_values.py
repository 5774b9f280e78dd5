"""Read schemaless JSON stored as Spark variants without raising errors on malformed rows.

Most of these expressions reference their argument more than once, so pass a column or a struct field.
"""

from collections.abc import Iterable

from griya.functions.sql import let

_END_SENTINEL = "end of input"


def parse_json(text: str, schema: str) -> str:
    """Parse all of ``text`` as a single JSON value and cast it to ``schema``, returning null on failure.

    Spark's parser stops after the first value and ignores the rest. Wrapping the text in an array,
    followed by a sentinel, detects trailing content.
    """
    wrapped = f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""
    is_fully_parsed = f"try_variant_get(wrapped, '$[1]', 'string') = '{_END_SENTINEL}'"
    return let(
        "wrapped",
        wrapped,
        f"if({is_fully_parsed}, try_variant_get(wrapped, '$[0]', '{schema}'), NULL)",
    )


def build_variant_schema(paths: Iterable[str]) -> str:
    """Build a nested struct type with a variant at each dotted path.

    A single cast to this type extracts all the fields, with null for missing ones. This is much
    faster than calling ``variant_get`` for each field.
    """
    children: dict[str, list[str]] = {}
    for path in paths:
        key, *rest = path.split(".", 1)
        children.setdefault(key, []).extend(rest)
    return (
        "struct<"
        + ", ".join(
            f"{key}: {build_variant_schema(rest) if rest else 'variant'}"
            for key, rest in children.items()
        )
        + ">"
    )


def fields(value: str, *keys: str) -> str:
    """Extract the given fields as a struct, or null if ``value`` is not an object."""
    return f"try_cast({value} AS {build_variant_schema(keys)})"


def as_array(value: str, element_type: str = "variant") -> str:
    """Cast a JSON array to a Spark array, returning null for any other value."""
    return f"try_cast({value} AS array<{element_type}>)"


def is_object(value: str) -> str:
    """Return true for a JSON object and false for anything else."""
    return f"{fields(value)} IS NOT NULL"


def is_string(value: str) -> str:
    """Check whether ``value`` is a JSON string."""
    return f"schema_of_variant({value}) = 'STRING'"


def is_integer(value: str) -> str:
    """Check whether ``value`` is a JSON number of up to 64 bits written without a fraction or exponent."""
    return f"schema_of_variant({value}) = 'BIGINT'"


def is_number(value: str) -> str:
    """Check whether ``value`` is a JSON number."""
    return f"substring_index(schema_of_variant({value}), '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"


def string(value: str) -> str:
    """Cast a JSON string to a Spark string, returning null for any other value."""
    return f"if({is_string(value)}, cast({value} AS string), NULL)"


def first_non_empty_string(*values: str) -> str:
    """Return the first non-empty JSON string in ``values``, or null."""
    candidates = [
        let("text", string(value), "if(text <> '', text, NULL)") for value in values
    ]
    return f"coalesce({', '.join(candidates)})"


def is_truthy(value: str) -> str:
    """Return true unless ``value`` is missing, null, false, 0, "", [] or {}."""
    return f"""CASE WHEN {is_object(value)} THEN size(try_cast({value} AS map<string, struct<>>)) > 0
        WHEN {is_string(value)} THEN cast({value} AS string) <> ''
        ELSE coalesce(array_size({as_array(value)}) > 0, try_cast({value} AS boolean)) END"""


def first_truthy(*values: str) -> str:
    """Return the first truthy value, falling back to the last value unchanged."""
    return f"CASE {' '.join(f'WHEN {is_truthy(value)} THEN {value}' for value in values[:-1])} ELSE {values[-1]} END"
