"""Text matching helpers with Unicode-aware whitespace and word boundaries."""

import re
from collections.abc import Iterable

from griya.functions.sql import any_of, literal

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Words are runs of letters, digits and underscores. Java's built-in word class also matches combining
# marks and joiners, which would hide the boundary between an emoji and the word that follows it.
WORD_CHARACTER = r"[\p{L}\p{N}_]"
WORD_END = f"(?!{WORD_CHARACTER})"

# Java lookbehind only steps by code point if the pattern contains a non-BMP character, such as this letter.
WORD_START = f"(?<![{WORD_CHARACTER}\N{MATHEMATICAL BOLD CAPITAL A}])"


def regex(pattern: str) -> str:
    """Return a SQL regex literal in which ``\\s`` matches all Unicode whitespace."""
    return literal(f"(?U){pattern}")


def build_alternation(words: Iterable[str]) -> str:
    """Build a regex that matches any of ``words`` literally, or never matches if ``words`` is empty."""
    return "|".join(map(re.escape, words)) or "(?!)"


def whole(pattern: str) -> str:
    """Wrap ``pattern`` in word boundaries."""
    return f"{WORD_START}(?:{pattern}){WORD_END}"


def strip(text: str) -> str:
    """Return a SQL expression that trims leading and trailing whitespace from ``text``."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def lower_or_empty(text: str) -> str:
    """Return a SQL expression that lowercases ``text``, treating null as an empty string."""
    return f"coalesce(lower({text}), '')"


def percent_decode(file_name: str) -> str:
    """Return a SQL expression that decodes %XX escapes, leaving plus signs and malformed file names unchanged."""
    return f"coalesce(try_url_decode(replace({file_name}, '+', '%2B')), {file_name})"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Return a SQL predicate that is true if ``text`` contains any of ``substrings``, even inside a word."""
    return any_of(f"contains({text}, {literal(substring)})" for substring in substrings)


def has_word(text: str, words: Iterable[str]) -> str:
    """Return a SQL predicate that is true if ``text`` contains any of ``words`` as a whole word.

    A cheap substring check runs first and short-circuits the regex for nearly all rows.
    """
    words = tuple(words)
    return f"({contains_any(text, words)} AND {text} RLIKE {regex(whole(build_alternation(words)))})"
