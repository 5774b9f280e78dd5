"""Helpers for safely composing Spark SQL expressions."""

import json
import math
from collections.abc import Iterable, Mapping


def literal(value: str | float | bool | None) -> str:
    """Convert a Python scalar to a SQL literal, safely escaping arbitrary strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        )
        return f"'{escaped}'"
    if isinstance(value, float):
        return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def constant(value: object, data_type: str) -> str:
    """Build an array, map or struct of the given type that the optimizer constant-folds into one literal."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def quote_identifier(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def array(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, returning false if there are none."""
    return "(" + (" OR ".join(conditions) or "false") + ")"


def case_when(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a CASE expression that returns the label of the first true condition, or ``otherwise``."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def lookup(key: str, mapping: Mapping[str, object], value_type: str) -> str:
    """Look up ``key`` in a small constant map, returning null if it is missing."""
    return f"try_element_at({constant(dict(mapping), f'map<string, {value_type}>')}, {key})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
