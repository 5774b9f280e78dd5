"""Synthetic training datasets with a known price formula and deliberately injected edge cases."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NUM_HOUSES = 1_500
NOISE = 0.15


def _generate_house(rng: random.Random, row_id: int) -> dict:
    """Generate a house whose price depends only on land area, building area and district, plus noise."""
    land_area = round(math.exp(rng.gauss(5, 0.5)))
    floors = rng.randint(1, 3)
    district = rng.randrange(8)
    building_area = round(land_area * floors * rng.uniform(0.4, 0.8))
    log_price = (
        16
        + 0.7 * math.log(land_area)
        + 0.4 * math.log(building_area)
        - 0.1 * district
        + rng.gauss(0, NOISE)
    )
    return {
        "row_id": row_id,
        "judul_listing": rng.choice([None, "Rumah"]),
        "harga": math.exp(log_price),
        "luas_tanah": land_area,
        "luas_bangunan": building_area,
        "kamar_tidur": rng.choice([2, 3, 4, None, math.nan]),
        "kamar_mandi": rng.choice([1, 2, 3, math.inf]),
        "lantai": floors,
        "carport": rng.choice([0, 1, 2, None]),
        "furnished": rng.choice(["Furnished", "Unfurnished", "", "it's ${x}\\", None]),
        "kondisi_properti": rng.choice(["Baru", *["Tidak diketahui"] * 4]),
        "keamanan": rng.choice([0, 1, None]),
        "taman": rng.choice([0, 1]),
        "latitude": rng.choice([None, *[-7.2 - 0.02 * district] * 9]),
        "longitude": rng.uniform(112.6, 112.8),
        "kecamatan": (
            f"district {district}" if rng.random() < 0.99 else f"seen once {row_id}"
        ),
        "jarak_ke_pusat_kota": 2.0 * district,
        "rasio_bangunan_tanah": building_area / land_area,
        "luas_bangunan_per_lantai": building_area / floors,
        "sumber_data": "portal",
    }


def write_synthetic_datasets(source_dir: Path, target_dir: Path) -> None:
    """Write the baseline and engineered datasets to ``target_dir``, using the schemas in ``source_dir``.

    A few houses have an invalid price, and a few appear in only one of the two datasets.
    """
    rng = random.Random(8)
    houses = [
        _generate_house(rng, row_id)
        for row_id in rng.sample(range(-(10**12), 10**12), NUM_HOUSES)
    ]
    for house, price in zip(houses[10:], [0.0, -1.0, math.nan, math.inf]):
        house["harga"] = price
    pq.write_table(
        pq.read_table(source_dir / "run_history.parquet"),
        target_dir / "run_history.parquet",
    )
    for name, rows in (
        ("baseline_dataset", houses[3:]),
        ("engineered_dataset", houses[:-3]),
    ):
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), target_dir / f"{name}.parquet"
        )
