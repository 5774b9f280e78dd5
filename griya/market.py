"""Job configuration for a city and its property listing portal."""

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame


class District(NamedTuple):
    """A gazetteer entry: a district's name, its centroid and an optional alternative spelling."""

    name: str
    lat: float
    lon: float
    alt_spelling: str | None = None


@dataclass(frozen=True)
class City:
    """A city's centre, bounding box for valid coordinates, neighbours and districts.

    The order of ``districts`` breaks ties between equally good matches. If there are too many to inline in
    a query plan, ``districts`` is empty and the ``gazetteer`` table is joined instead, with identical results.
    """

    name: str
    center: tuple[float, float]
    lat_range: tuple[float, float]
    lon_range: tuple[float, float]
    neighbours: tuple[str, ...]
    districts: tuple[District, ...]
    gazetteer: DataFrame | None = field(default=None, repr=False)

    @property
    def spellings(self) -> dict[str, int]:
        """A mapping from lowercase spelling to district index. Primary names take precedence over alternatives."""
        candidates = [
            (district.name, index) for index, district in enumerate(self.districts)
        ]
        candidates += [
            (district.alt_spelling, index)
            for index, district in enumerate(self.districts)
        ]
        spellings: dict[str, int] = {}
        for spelling, index in candidates:
            if spelling:
                spellings.setdefault(spelling.lower(), index)
        return spellings


class DistrictSearch(NamedTuple):
    """A district search on the portal, with its region and its position in the crawl order."""

    slug: str
    district: str
    search_region: str
    region_ord: int
    slot: int


@dataclass(frozen=True)
class Portal:
    """A listing portal and the district searches used to crawl a city's listings."""

    base_url: str
    sale_path: str
    source_tag: str
    default_address: str
    searches: tuple[DistrictSearch, ...]

    @property
    def regions(self) -> tuple[str, ...]:
        """The search regions, in the order used to allocate the remainder of the target row count."""
        ranked = sorted(
            (search.region_ord, search.search_region) for search in self.searches
        )
        return tuple(dict.fromkeys(region for _, region in ranked))


@dataclass(frozen=True)
class CrawlDefaults:
    """Default crawl settings for snapshots that do not specify their own."""

    target_rows: int = 4000
    max_pages: int = 250
