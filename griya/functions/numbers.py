"""Parse manually entered numbers and guard against NaN and infinity."""

from griya.functions.text import regex, strip

_DECIMAL_PATTERN = (
    r"^\s*+[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\s*+\z"
)


def is_finite(number: str) -> str:
    """Check whether ``number`` is finite, propagating null. False for NaN, which Spark orders above infinity."""
    return f"abs(double({number})) < double('inf')"


def finite_or_null(number: str) -> str:
    """Cast ``number`` to a double, returning null if it is not finite."""
    return f"if({is_finite(number)}, double({number}), NULL)"


def is_positive(number: str) -> str:
    """Check whether ``number`` is finite and greater than zero."""
    return f"({number} > 0 AND {is_finite(number)})"


def parse_decimal(text: str) -> str:
    """Parse a plain ASCII decimal as a double, returning null for any other input.

    A cast alone would also accept ``3d``, ``0x1p3`` and ``inf``.
    """
    return f"if({text} RLIKE {regex(_DECIMAL_PATTERN)}, try_cast({strip(text)} AS double), NULL)"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient if both operands are finite and the divisor is positive, otherwise null."""
    return f"if({is_finite(dividend)} AND {is_positive(divisor)}, {dividend} / {divisor}, NULL)"
