"""Text rules for flagging out-of-scope listings: anything but ordinary houses for sale within the city.

Input text must be lowercase and non-null; see ``griya.functions.text.lower_or_empty``.
"""

import re

from griya.functions.text import build_alternation, contains_any, has_word, regex, whole
from griya.market import City

# Keywords that indicate an auction or seizure.
AUCTION_WORDS = ("lelang", "sita", "sitaan", "disita", "penyitaan", "eksekusi")

# Title text after these words describes nearby places or potential uses, not the property itself.
CUE_WORDS = ("cocok", "dekat", "untuk", "utk", "unt", "bisa", "potensi", "ada")

# Patterns for boarding houses, lodgings, warehouses, hotels, flats, shops and office buildings.
NONRESIDENTIAL_PATTERNS = (
    r"rumah\s+(?:kost?(?:-kosan)?|homestay|gudang)",
    r"kost?(?:-kosan)?\s+(?:aktif|eksklusif|investment)",
    r"eks\s+penginapan",
    r"^(?:(?:di\s*jual|jual|sewa)\s*(?:/\s*jual)?\s+)?(?:hotel|apartemen|ruko|gedung)",
)

# Prefilter: every pattern above requires one of these substrings, so other titles skip regex matching.
_PROPERTY_TYPES = (
    "kos",
    "homestay",
    "gudang",
    "penginapan",
    "hotel",
    "apartemen",
    "ruko",
    "gedung",
)


def build_city_suffix_pattern(city: City) -> str:
    """Build the pattern for the city suffix after a district name, as in "rungkut, kota surabaya"."""
    return rf"\s*,\s*(?:kota\s+)?{re.escape(city.name.lower())}"


def is_local(address: str, city: City) -> str:
    """Check whether the address has one of ``city.districts`` directly before the city name."""
    return f"{address} RLIKE {regex(whole(f'(?:{build_alternation(city.spellings)}){build_city_suffix_pattern(city)}'))}"


def mentions_neighbouring_town(text: str, city: City) -> str:
    """Check whether the text mentions a neighbouring town."""
    return has_word(text, (town.lower() for town in city.neighbours))


def is_out_of_area(title: str, address: str, is_local_address: str, city: City) -> str:
    """Check whether a neighbouring town appears in the address, or in the title when the address is not local."""
    return f"({mentions_neighbouring_town(address, city)} OR ({mentions_neighbouring_town(title, city)} AND NOT ({is_local_address})))"


def is_auction(title: str) -> str:
    """Check whether the title mentions an auction or seizure. Negation is not handled."""
    return has_word(title, AUCTION_WORDS)


def is_nonresidential(title: str) -> str:
    """Check whether the title, up to its first cue word, describes something other than a family house."""
    leading_clause = (
        f"split({title}, {regex(whole(build_alternation(CUE_WORDS)))}, 2)[0]"
    )
    pattern = regex(whole("|".join(NONRESIDENTIAL_PATTERNS)))
    return (
        f"({contains_any(title, _PROPERTY_TYPES)} AND {leading_clause} RLIKE {pattern})"
    )
