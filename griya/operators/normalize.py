"""Set invalid attribute values to null, without dropping rows or imputing values.

All steps take listings in the common schema from ``griya.operators.feeds`` and are idempotent.
"""

from pyspark.sql import DataFrame

from griya.functions.geo import is_within_city_bounds
from griya.functions.sql import lookup
from griya.functions.text import strip
from griya.market import City
from griya.operators.frames import with_columns
from griya.schema import COORDINATES, COUNTS, FACILITIES

FLOOR_RANGE = (1, 6)

# Minimum land or building area, in square metres, required per unit of each count column.
MIN_AREA_PER_UNIT = {
    "carport": (10, "luas_tanah"),
    "kamar_tidur": (6, "luas_bangunan"),
    "kamar_mandi": (2, "luas_bangunan"),
}

# Recognised furnishing spellings and their standard labels.
FURNISHING_LABELS = {
    "unfurnished": "Unfurnished",
    "semi furnished": "Semi Furnished",
    "furnished": "Furnished",
    "fully furnished": "Furnished",
}


def blank_out_of_domain(listings: DataFrame) -> DataFrame:
    """Nullify negative or fractional counts, floor counts outside ``FLOOR_RANGE``, and flags other than 0 or 1."""
    range_checks = {name: f"{name} >= 0" for name in COUNTS}
    range_checks["lantai"] = "lantai >= {} AND lantai <= {}".format(*FLOOR_RANGE)
    count_exprs = {
        name: f"if({in_range} AND {name} = rint({name}), {name}, NULL)"
        for name, in_range in range_checks.items()
    }
    flag_exprs = {
        name: f"CASE {name} WHEN 0 THEN 0 WHEN 1 THEN 1 END" for name in FACILITIES
    }
    return with_columns(listings, **count_exprs, **flag_exprs)


def nullify_implausible_counts(listings: DataFrame) -> DataFrame:
    """Nullify counts that are too large for the stated area. Counts are unchanged if the area is null."""
    count_exprs = {
        name: f"if({name} * {min_area} > {area_col}, NULL, {name})"
        for name, (min_area, area_col) in MIN_AREA_PER_UNIT.items()
    }
    return with_columns(listings, **count_exprs)


def nullify_invalid_pins(listings: DataFrame, city: City) -> DataFrame:
    """Nullify both coordinates unless they form a point within the city's bounding box."""
    is_valid = is_within_city_bounds(*COORDINATES, city)
    return with_columns(
        listings, **{name: f"if({is_valid}, {name}, NULL)" for name in COORDINATES}
    )


def standardize_furnishing(listings: DataFrame) -> DataFrame:
    """Map furnishing spellings to the three standard labels, and anything else to null."""
    return with_columns(
        listings,
        furnished=lookup(f"lower({strip('furnished')})", FURNISHING_LABELS, "string"),
    )


def normalize(listings: DataFrame, city: City) -> DataFrame:
    """Nullify out-of-domain values, implausible counts and invalid pins, then standardise furnishing labels."""
    return standardize_furnishing(
        nullify_invalid_pins(
            nullify_implausible_counts(blank_out_of_domain(listings)), city
        )
    )
