"""Extract the data payload from a search page's scripts and parse the adverts it contains."""

import re

from griya.functions.json_values import parse_json
from griya.functions.sql import let, literal, struct
from griya.functions.text import regex

# Page format: the script call wrapping each payload chunk, the prefix of an advert object, the
# remainder of a house slug, and the maximum object length to parse.
CHUNK_PATTERN = r'self\.__next_f\.push\(\[1,\s*"((?d).*?)"\]\)'
ADVERT_PREFIX = '{"slug":"/properti/'
HOUSE_SLUG_PATTERN = r'[^"]*hos[0-9]+[^"]*"'
MAX_ADVERT_LENGTH = 35_000


def extract_raw_chunks(html: str) -> str:
    """Extract the escaped payload chunks in page order."""
    return f"regexp_extract_all(coalesce({html}, ''), {regex(CHUNK_PATTERN)})"


def unescape_chunk(chunk: str) -> str:
    """Unescape a chunk, returning null if it is not valid JSON string content."""
    json_string = f"""concat('"', {chunk}, '"')"""
    return parse_json(json_string, "string")


def payload(html: str) -> str:
    """Unescape and concatenate a page's payload chunks. Chunks that cannot be unescaped are included as is."""
    return f"array_join(transform({extract_raw_chunks(html)}, chunk -> coalesce({unescape_chunk('chunk')}, chunk)), '')"


def _extract_leading_object(text: str) -> str:
    """Parse the JSON object at the start of ``text`` if it ends within ``MAX_ADVERT_LENGTH`` characters."""
    parsed = struct(advert="try_parse_json(source)", source="source")
    parsed_or_null = let("found", parsed, "if(found.advert IS NULL, NULL, found)")
    truncated_text = f"if(octet_length(rest) > {MAX_ADVERT_LENGTH}, left(rest, {MAX_ADVERT_LENGTH}), rest)"
    return let("source", let("rest", text, truncated_text), parsed_or_null)


def extract_adverts(payload_text: str) -> str:
    """Extract all valid adverts from a payload, in order, as structs of ``advert`` and ``source``.

    The payload is split at each advert prefix, and the leading object of each segment is parsed.
    Parsing is retried with the following segments appended only when an object is incomplete at the
    segment boundary, because it either contains a nested advert or is malformed.
    """
    prefix = literal(ADVERT_PREFIX)
    segments = f"split({payload_text}, {regex(f'{re.escape(ADVERT_PREFIX)}(?={HOUSE_SLUG_PATTERN})')})"
    max_segments = MAX_ADVERT_LENGTH // len(ADVERT_PREFIX) + 1
    single_segment_advert = _extract_leading_object(f"concat({prefix}, piece)")
    multi_segment_advert = _extract_leading_object(
        f"concat({prefix}, array_join(slice(pieces, piece_no + 1, {max_segments}), {prefix}))"
    )
    adverts = f"transform(pieces, (piece, piece_no) -> if(piece_no > 0, coalesce({single_segment_advert}, {multi_segment_advert}), NULL))"
    return let("pieces", segments, f"array_compact({adverts})")
