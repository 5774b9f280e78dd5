"""Column names, types and labels shared by all jobs.

Listing columns and their labels keep the Indonesian names used in the source data.
"""

from collections.abc import Iterable, Mapping

# The listing columns in their standard order, with the types that the collector stores.
LISTING_TYPES = {
    "judul_listing": "string",
    "harga": "bigint",
    "luas_tanah": "double",
    "luas_bangunan": "double",
    "kamar_tidur": "int",
    "kamar_mandi": "int",
    "lantai": "int",
    "carport": "int",
    "furnished": "string",
    "keamanan": "int",
    "taman": "int",
    "alamat_teks": "string",
    "latitude": "double",
    "longitude": "double",
    "url_listing": "string",
    "sumber_data": "string",
    "wilayah_scraping": "string",
}
LISTING_COLUMNS = tuple(LISTING_TYPES)
REQUIRED_COLUMNS = LISTING_COLUMNS[:-1]
SOURCE_COLUMNS = (*LISTING_COLUMNS, "kondisi_properti")
NUMERIC_COLUMNS = tuple(
    name for name, dtype in LISTING_TYPES.items() if dtype != "string"
)

PRICE_AND_AREAS = ("harga", "luas_tanah", "luas_bangunan")
COUNTS = ("kamar_tidur", "kamar_mandi", "lantai", "carport")
FACILITIES = ("keamanan", "taman")
COORDINATES = ("latitude", "longitude")
LOCATION = ("kecamatan", "jarak_ke_pusat_kota")
RATIOS = ("rasio_bangunan_tanah", "luas_bangunan_per_lantai")
CONDITION = ("kondisi_properti", "asal_kondisi", "bukti_kondisi")

# All columns that a training dataset may contain, in dataset order.
DATASET_COLUMNS = (
    "judul_listing",
    *PRICE_AND_AREAS,
    *COUNTS,
    "furnished",
    "kondisi_properti",
    *FACILITIES,
    *COORDINATES,
    *LOCATION,
    *RATIOS,
    "sumber_data",
)
DATASET_TYPES = (
    dict.fromkeys(DATASET_COLUMNS, "double")
    | dict.fromkeys(
        ("judul_listing", "furnished", "kondisi_properti", "kecamatan", "sumber_data"),
        "string",
    )
    | dict.fromkeys(FACILITIES, "int")
)

# Key columns that identify a row and define its arrival order: row_id for tables, file and record
# number for CSV records, and page and position within the page for scraped listings.
ID_TYPES = {
    "feed": "string",
    "row_id": "bigint",
    "file_id": "bigint",
    "file_name": "string",
    "record_no": "bigint",
    "fetch_id": "bigint",
    "position": "int",
}

# Labels for an unknown district or condition, and for rows that did not come from a regional search.
UNKNOWN = "Tidak diketahui"
UNRECORDED_REGION = "Tidak tercatat (data lama)"
BROKER_REGION = "Broker (bukan scraping)"


class DataError(ValueError):
    """Raised when a problem with the data prevents a job from continuing."""


def id_columns(columns: Iterable[str]) -> list[str]:
    """Return the ID columns present in ``columns``, most significant first."""
    present = set(columns)
    return [name for name in ID_TYPES if name in present]


def ddl(types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
