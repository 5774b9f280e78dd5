"""The default market: Surabaya, its 31 districts and its five search regions."""

from griya.market import City, District, Portal, DistrictSearch

# District centroids in gazetteer order, with the two alternative spellings in common use.
_DISTRICTS = (
    District("Tegalsari", -7.2721, 112.7386),
    District("Simokerto", -7.2396, 112.7533),
    District("Genteng", -7.2589, 112.7483),
    District("Bubutan", -7.2514, 112.7314),
    District("Gubeng", -7.2798, 112.7584),
    District("Gunung Anyar", -7.3361, 112.7915, "Gununganyar"),
    District("Sukolilo", -7.2885, 112.7845),
    District("Tambaksari", -7.2523, 112.7661),
    District("Mulyorejo", -7.2655, 112.7925),
    District("Rungkut", -7.3195, 112.7758),
    District("Tenggilis Mejoyo", -7.3186, 112.7583),
    District("Benowo", -7.2372, 112.6328),
    District("Pakal", -7.2425, 112.6072),
    District("Asemrowo", -7.2486, 112.6989),
    District("Sukomanunggal", -7.2725, 112.7086),
    District("Tandes", -7.2619, 112.6783),
    District("Sambikerep", -7.2798, 112.6489),
    District("Lakarsantri", -7.3105, 112.6472),
    District("Wonokromo", -7.2985, 112.7381),
    District("Wonocolo", -7.3182, 112.7386),
    District("Wiyung", -7.3092, 112.6845),
    District("Karangpilang", -7.3325, 112.7028),
    District("Jambangan", -7.3189, 112.7167),
    District("Gayungan", -7.3328, 112.7297),
    District("Dukuh Pakis", -7.2925, 112.7025),
    District("Sawahan", -7.2789, 112.7228),
    District("Bulak", -7.2355, 112.7981),
    District("Kenjeran", -7.2289, 112.7786),
    District("Semampir", -7.2214, 112.7525),
    District("Pabean Cantian", -7.2285, 112.7386, "Pabean Cantikan"),
    District("Krembangan", -7.2361, 112.7225),
)

# The administrative regions and their districts, both in crawl order.
_REGIONS = {
    "Surabaya Timur": (
        "Gubeng",
        "Gunung Anyar",
        "Sukolilo",
        "Tambaksari",
        "Mulyorejo",
        "Rungkut",
        "Tenggilis Mejoyo",
    ),
    "Surabaya Barat": (
        "Benowo",
        "Pakal",
        "Asemrowo",
        "Sukomanunggal",
        "Tandes",
        "Sambikerep",
        "Lakarsantri",
    ),
    "Surabaya Utara": ("Bulak", "Kenjeran", "Semampir", "Pabean Cantian", "Krembangan"),
    "Surabaya Selatan": (
        "Wonokromo",
        "Wonocolo",
        "Wiyung",
        "Karangpilang",
        "Jambangan",
        "Gayungan",
        "Dukuh Pakis",
        "Sawahan",
    ),
    "Surabaya Pusat": ("Tegalsari", "Simokerto", "Genteng", "Bubutan"),
}

_SLUGS = {
    d.name: "-".join((d.alt_spelling or d.name).lower().split()) for d in _DISTRICTS
}

CITY = City(
    name="Surabaya",
    center=(-7.2575, 112.7521),
    lat_range=(-7.5, -7.1),
    lon_range=(112.5, 112.9),
    neighbours=(
        "Mojokerto",
        "Sidoarjo",
        "Gresik",
        "Lamongan",
        "Bangkalan",
        "Mojosari",
        "Krian",
    ),
    districts=_DISTRICTS,
)

PORTAL = Portal(
    base_url="https://listings.example",
    sale_path="/jual/surabaya/",
    source_tag="portal",
    default_address=CITY.name,
    searches=tuple(
        DistrictSearch(_SLUGS[district], district, region, region_ord, slot)
        for region_ord, (region, districts) in enumerate(_REGIONS.items())
        for slot, district in enumerate(districts)
    ),
)
