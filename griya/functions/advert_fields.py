"""Extract typed listing columns from raw adverts, whose fields may be numbers, strings or objects.

In this module, ``advert`` is a struct with a variant at each path the extractor needs; see
``griya.functions.json_values.build_variant_schema``.
"""

from griya.functions import json_values as js
from griya.functions.sql import case_when, let, literal
from griya.functions.text import contains_any, regex, strip
from griya.market import Portal

# JSON paths of the source fields for each column group.
LINK_PATHS = ("slug", "url")
PRICE_PATHS = ("price",)
AREA_PATHS = ("attributes.landSize", "attributes.buildingSize")
COORDINATE_PATHS = ("locationPin", "coordinate")
COUNT_PATHS = tuple(
    f"attributes.{key}"
    for key in ("bedrooms", "bathrooms", "floors", "tier", "carports", "garages")
)
FURNISHING_PATHS = ("attributes.furnishing", "attributes.furnished")
TEXT_PATHS = (
    "title",
    "shortDescription",
    "overview",
    "attributes.residentialFacilities",
    "attributes.roomFacilities",
)
ADDRESS_PATHS = ("location.text", "locations", "address")
VALIDATED_PATHS = (*LINK_PATHS, *PRICE_PATHS, *AREA_PATHS)
ALL_PATHS = (
    *VALIDATED_PATHS,
    *COORDINATE_PATHS,
    *COUNT_PATHS,
    *FURNISHING_PATHS,
    *TEXT_PATHS,
    *ADDRESS_PATHS,
)

# Indonesian price units for billions and millions of rupiah.
BILLION_WORDS = ("miliar", "milyar", "m")
MILLION_WORDS = ("juta", "jt")

# Keywords that set the security and garden flags.
FACILITY_KEYWORDS = {
    "keamanan": ("keamanan", "security", "satpam", "one gate", "cctv", "24 jam"),
    "taman": ("taman", "garden", "halaman", "backyard"),
}

# Rejection reasons: missing URL, invalid price, missing land or building area.
NO_URL = "URL kosong"
BAD_PRICE = "Harga tidak valid"
NO_AREA = "Luas tanah atau bangunan kosong"

_AMOUNT_PATTERN = regex(
    rf"([0-9.,]+)\s*(?i:({'|'.join(BILLION_WORDS)})|({'|'.join(MILLION_WORDS)}))?"
)
_DOT_THOUSANDS_PATTERN = regex(r",|^[0-9]{1,3}(?:\.[0-9]{3})++$")
_DECIMAL_ONLY_PATTERN = regex(r"^(?:[0-9]++\.?[0-9]*+|\.[0-9]++)$")
_DIGITS_ONLY_PATTERN = regex(r"^[0-9]++\z")
_INTEGER_PRICE_PATTERN = regex(r'"(?:price|display)"\s*:\s*(-?[0-9]{19,}+)(?![.eE])')
_DECIMAL_PATTERN = regex(r"[-+]?[0-9]*\.?[0-9]+")


def parse_rupiah(text: str) -> str:
    """Parse a price such as ``Rp 1,5 Miliar`` into whole rupiah, or null if it is invalid or overflows.

    The unit is applied by shifting the decimal point in the digit string, avoiding floating-point error.
    """
    exponent = f"""CASE WHEN regexp_extract(shown, {_AMOUNT_PATTERN}, 2) <> '' THEN 9
                     WHEN regexp_extract(shown, {_AMOUNT_PATTERN}, 3) <> '' THEN 6 ELSE 0 END"""
    amount = f"""CASE WHEN zeros = 0 THEN translate(digits, '.,', '')
                      WHEN digits RLIKE {_DOT_THOUSANDS_PATTERN} THEN translate(digits, ',.', '.')
                      ELSE digits END"""
    scaled_amount = "concat(split_part(amount, '.', 1), rpad(split_part(amount, '.', 2), zeros, '0'))"
    result = let(
        "amount",
        amount,
        f"if(amount RLIKE {_DECIMAL_ONLY_PATTERN}, try_cast({scaled_amount} AS bigint), NULL)",
    )
    result = let(
        "digits",
        f"regexp_extract(shown, {_AMOUNT_PATTERN}, 1)",
        let("zeros", exponent, result),
    )
    return let("shown", text, result)


def _format_double(number: str) -> str:
    """Format a double as its shortest string, dropping the exponent (only used below 0.0001 and from 1e16 up)."""
    fixed_point = f"string(try_cast(string({number}) AS decimal(38, 21)))"
    return f"""if(abs({number}) >= 1e-4D AND abs({number}) < 1e16D,
        regexp_replace({fixed_point}, '(?<=[0-9])0+$', ''), regexp_replace(string({number}), '([.]0)?E.*', ''))"""


def extract_price(advert: str, raw_json: str) -> str:
    """Extract the asking price from a positive offer, falling back to the display price.

    Bare numbers are parsed as text: integers as written, other numbers as their shortest double
    representation. JSON parsing loses whether a very long number was an integer, so this is recovered
    from ``raw_json``, the advert's JSON text.
    """
    number = "try_cast(display AS double)"
    long_integer = f"""get(filter(regexp_extract_all({raw_json}, {_INTEGER_PRICE_PATTERN}),
                                  token -> try_cast(token AS double) = {number}), 0)"""
    display_text = f"""CASE WHEN {js.is_string("display")} THEN cast(display AS string)
        WHEN {js.is_number("display")} AND {number} <> 0 THEN if({js.is_integer("display")},
            cast(display AS string), coalesce({long_integer}, {_format_double(number)})) END"""
    display_price = parse_rupiah(
        let("display", f"coalesce(tag.display, {advert}.price)", display_text)
    )
    has_valid_offer = f"""({js.is_number("tag.offer")} OR cast(tag.offer AS string) RLIKE {_DIGITS_ONLY_PATTERN})
                     AND try_cast(tag.offer AS double) >= 1"""
    price = f"if({has_valid_offer}, try_cast(tag.offer AS bigint), {display_price})"
    return let("tag", js.fields(f"{advert}.price", "offer", "display"), price)


def _unwrap_value(
    value: str, keys: tuple[str, str] = ("value", "formattedValue")
) -> str:
    """Unwrap a ``{value, formattedValue}`` object. Other values are returned unchanged."""
    return let(
        "wrapper",
        js.fields(value, *keys),
        js.first_truthy(*(f"wrapper.{key}" for key in keys), value),
    )


def measure(value: str) -> str:
    """Parse a double from a number, the first decimal in a string, or an object wrapping either."""
    first_decimal = f"regexp_extract(replace(cast(scalar AS string), ',', '.'), {_DECIMAL_PATTERN}, 0)"
    number = f"""CASE WHEN {js.is_string("scalar")} THEN try_cast({first_decimal} AS double)
                      WHEN {js.is_number("scalar")} THEN try_cast(scalar AS double) END"""
    return let("given", value, let("scalar", _unwrap_value("given"), number))


def count(value: str) -> str:
    """Parse an int. Bare integers are unchanged; other values use their first digits, ignoring sign and fraction."""
    first_digits = "regexp_extract(cast(scalar AS string), '[0-9]+', 0)"
    number = f"""CASE WHEN {js.is_string("scalar")} THEN try_cast({first_digits} AS int)
                      WHEN {js.is_integer("scalar")} AND NOT {js.is_object("given")} THEN try_cast(scalar AS int)
                      WHEN {js.is_number("scalar")} THEN try_cast(abs(try_cast(scalar AS double)) AS int) END"""
    return let("given", value, let("scalar", _unwrap_value("given"), number))


def extract_areas(advert: str) -> dict[str, str]:
    """Extract the land and building areas."""
    return {
        "luas_tanah": measure(f"{advert}.attributes.landSize"),
        "luas_bangunan": measure(f"{advert}.attributes.buildingSize"),
    }


def extract_coordinates(advert: str) -> dict[str, str]:
    """Extract the latitude and longitude."""

    def extract_coordinate(*keys: str) -> str:
        location = js.fields(
            js.first_truthy(f"{advert}.locationPin", f"{advert}.coordinate"), *keys
        )
        return measure(
            let("pin", location, js.first_truthy(*(f"pin.{key}" for key in keys)))
        )

    return {
        "latitude": extract_coordinate("latitude", "lat"),
        "longitude": extract_coordinate("longitude", "lon", "lng"),
    }


def extract_counts(advert: str) -> dict[str, str]:
    """Extract the number of bedrooms, bathrooms, floors and parking spaces."""
    attributes = f"{advert}.attributes"
    return {
        "kamar_tidur": count(f"{attributes}.bedrooms"),
        "kamar_mandi": count(f"{attributes}.bathrooms"),
        "lantai": count(js.first_truthy(f"{attributes}.floors", f"{attributes}.tier")),
        "carport": count(
            js.first_truthy(f"{attributes}.carports", f"{attributes}.garages")
        ),
    }


def _string_or_empty(value: str) -> str:
    return f"coalesce({js.string(value)}, '')"


def build_descriptive_text(advert: str) -> str:
    """Concatenate the title, description, overview and facility fields into one lowercase string."""

    def extract_facility_text(value: str) -> str:
        combined_text = f"concat({_string_or_empty('wrapper.value')}, ' ', {_string_or_empty('wrapper.formattedValue')})"
        wrapper = js.fields(value, "value", "formattedValue")
        return let(
            "wrapper",
            wrapper,
            f"if(wrapper IS NULL, {js.string(value)}, {combined_text})",
        )

    overview = (
        f"coalesce({js.as_array(f'{advert}.overview')}, array({advert}.overview))"
    )
    parts = [
        _string_or_empty(f"{advert}.title"),
        _string_or_empty(f"{advert}.shortDescription"),
        f"transform({overview}, entry -> {js.string('entry')})",
        extract_facility_text(f"{advert}.attributes.residentialFacilities"),
        extract_facility_text(f"{advert}.attributes.roomFacilities"),
    ]
    return f"lower(concat_ws(' ', {', '.join(parts)}))"


def extract_facility_flags(text: str) -> dict[str, str]:
    """Derive 0/1 flags by matching keywords as substrings of the ``build_descriptive_text`` output."""
    return {
        flag: f"int({contains_any(text, keywords)})"
        for flag, keywords in FACILITY_KEYWORDS.items()
    }


def extract_address_candidates(advert: str, portal: Portal) -> dict[str, str]:
    """Return candidate addresses by source, in priority order. Missing candidates are null."""
    locations = js.as_array(f"{advert}.locations", js.build_variant_schema(["name"]))
    joined_names = f"array_join(array_distinct(transform({locations}, place -> {js.first_non_empty_string('place.name')})), ', ')"
    return {
        "text": js.first_non_empty_string(f"{advert}.location.text"),
        "locations": let("joined", joined_names, "if(joined <> '', joined, NULL)"),
        "address": js.first_non_empty_string(f"{advert}.address"),
        "default": literal(portal.default_address),
    }


def address(advert: str, portal: Portal) -> str:
    """Return the first non-null address candidate."""
    return f"coalesce({', '.join(extract_address_candidates(advert, portal).values())})"


def title(advert: str) -> str:
    """Return the trimmed title, or an empty string if it is missing."""
    return strip(_string_or_empty(f"{advert}.title"))


def extract_furnishing(advert: str) -> str:
    """Extract and trim the advertised furnishing label, preferring the formatted value to the raw one."""
    furnishing = js.first_truthy(
        f"{advert}.attributes.furnishing", f"{advert}.attributes.furnished"
    )
    label = let(
        "scalar",
        _unwrap_value("given", ("formattedValue", "value")),
        js.first_non_empty_string("scalar"),
    )
    return strip(let("given", furnishing, label))


def extract_url(advert: str, portal: Portal) -> str:
    """Extract the advert's absolute URL, or null if it is missing."""
    link = js.first_non_empty_string(f"{advert}.slug", f"{advert}.url")
    return let(
        "link",
        link,
        f"if(startswith(link, 'http'), link, concat({literal(portal.base_url)}, link))",
    )


def get_rejection_reason(
    url: str, asking_price: str, land_area: str, building_area: str
) -> str:
    """Return the rejection reason for the first failed check, or null if the advert is valid."""
    return case_when(
        {
            NO_URL: f"{url} IS NULL",
            BAD_PRICE: f"coalesce({asking_price}, 0) <= 0",
            NO_AREA: f"coalesce({land_area}, 0) = 0 OR coalesce({building_area}, 0) = 0",
        }
    )
