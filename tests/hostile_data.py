"""Generate small input tables of edge cases. All data is synthetic, and much of it is deliberately malformed."""

import csv
import datetime
import io
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from griya.schema import LISTING_COLUMNS, LISTING_TYPES, NUMERIC_COLUMNS

SEPARATORS = [
    *" " * 5,
    "  ",
    "\t",
    "\n",
    "\xa0",
    "\N{EM SPACE}",
    "\N{LINE SEPARATOR}",
    "\x85",
    ", ",
    "❤️",
    *"-_²é/",
]
PHRASES = [
    "Rumah",
    "rumah baru",
    "baru renovasi",
    "di renov",
    "butuh direnovasi",
    "on progress renov",
    "brand new",
    "terawat",
    "tidak",
    "belum pernah",
    "kondisi rumah prima",
    "Kost",
    "kos-kosan aktif",
    "eks penginapan",
    "Di Jual",
    "Sewa / Jual",
    "RUKO",
    "hotel",
    "gudang",
    "cocok",
    "ada",
    "dekat",
    "LELANG",
    "sitaan",
    "universitas",
    "Sidoarjo",
    "krian",
    '"asri"',
    "{x}",
    "\\",
    "${env:HOME}",
    "100%",
    "it's",
    "𝐀sita",
    "one",
    "gate",
    "24",
    "jam",
    "utamanya",
]
ADDRESS_PREFIXES = [
    "",
    "",
    "Kec. ",
    "kecamatan\xa0",
    "Kec.",
    "Jl. ",
    "dekat kec ",
    "xkec ",
    "kec kec ",
    "\t",
]
NUMBER_TEXTS = [
    "",
    " ",
    "3",
    "3.0",
    "+2",
    "-0",
    ".5",
    "5.",
    "1e2",
    "1E400",
    "1e-400",
    "\xa0120\t",
    "1,5",
    "3d",
    "2f",
    "0x10",
    "NaN",
    "Infinity",
    "-inf",
    "1_000",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "1 2",
    ".",
    "e5",
    "--1",
    "2.5",
    "-1",
    "1500000000",
    "-7.3",
    "112.7",
    "7\n",
]
INVALID_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -5.0]
EDGE_CASE_DOUBLES = [
    *INVALID_DOUBLES,
    1e-9,
    14.999,
    15.0,
    1e12,
    -7.5,
    -7.1,
    112.5,
    112.9,
]
EDGE_CASE_INTEGERS = [None, -1, 0, 1, 2, 6, 7, 60, 2**31 - 1, -(2**31)]
JSON_VALUES = [
    None,
    True,
    False,
    0,
    0.0,
    3,
    -2,
    2.5,
    -0.5,
    120,
    2**31,
    2**40,
    "",
    " ",
    "0",
    "-2",
    "3+1",
    "120,5 m²",
    "1.200 m2",
    ".5",
    "false",
    "[]",
    "{}",
    "n/a",
    "99999999999",
    " Semi Furnished\xa0",
    [],
    [None],
    [3],
    {},
    {"other": 1},
]
PRICES = [
    "Rp 4,1 Miliar",
    "Rp 1.250 Juta",
    "Rp 1.25 M",
    "1.250,5\xa0JT",
    "Rp 750.000,00",
    "Rp. 500 Juta",
    ",5 m",
    "5, m",
    "1,2,3 M",
    "1.2.3 M",
    "99999999999 miliar",
    "0,0000000019 M",
    "Rp 0",
    "hubungi",
    "850000000",
    "00012",
    "-5",
    850_000_000,
    -7,
    0.5,
    1250.75,
]
MALFORMED_CHUNKS = ['"bad \\x escape"', '"raw\ttab"', '"a","b"', '"line\nfeed"']
EDGE_CASE_CELLS = ["NA", " NA", "None", "a\r\n\r\nb", '"']
SOURCE_NAMES = [
    *["broker"] * 2,
    *["portal_raw_z é/[1]*%41"] * 3,
    "portal_raw_2026",
    "_stray",
    "Portal_raw_zz",
    "a=b",
]
SNAPSHOT_SETTINGS = [
    (1, 90, None),
    (2, 5, 3),
    (3, None, None),
    (4, 4, 9),
    (5, 23, 4),
    (6, 50, 0),
    (7, 67, None),
    (10, -3, 1),
]
FIRST_FETCH_TIME = datetime.datetime(2026, 1, 5, tzinfo=datetime.UTC)


class _EdgeCaseGenerator:
    def __init__(self, source: Path, seed: int) -> None:
        self.random = random.Random(seed)
        self.source = source
        self.districts = self.rows("districts")
        self.searches = self.rows("search_districts")
        self.ids = self.random.sample(range(-(2**62), 2**62, 2**40 + 1), 900)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(self.source / f"{name}.parquet").to_pylist()

    def pick(self, *choices):
        return self.random.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def mostly(self, default, *edge_cases, odd_share: float = 0.1):
        return self.pick(*edge_cases) if self.chance(odd_share) else default

    def some(self, values: dict) -> dict:
        return {key: value for key, value in values.items() if self.chance(0.75)}

    def title(self) -> str:
        words = " ".join(
            self.random.choices(PHRASES, k=self.random.randint(0, 4))
        ).split()
        return "".join(word + self.pick(*SEPARATORS) for word in words)

    def address_part(self) -> str:
        district = self.pick(*self.districts)
        name = self.pick(
            district["district"],
            (district["alt_spelling"] or district["district"]).upper(),
        )
        district_text = (
            self.pick(*ADDRESS_PREFIXES)
            + name
            + self.pick("", "", " ", " blok A", "an", "\n")
        )
        return self.pick(district_text, district_text, "Kota  Surabaya", "Surabaya")

    def address(self) -> str:
        parts = [self.address_part() for _ in range(self.random.randint(0, 3))]
        return self.pick(",", ", ", ";", " ").join(parts) + self.mostly("", " Gresik")

    def slug(self) -> str:
        return f"/properti/surabaya/hos{self.random.randint(1, 150)}/"

    def listing(self, row: dict, as_text: bool) -> dict:
        url = f"https://listings.example{self.slug()}"
        text_fields = {
            "judul_listing": self.mostly(self.title(), None),
            "alamat_teks": self.mostly(self.address(), None),
            "url_listing": self.pick(
                None, "", "\N{IDEOGRAPHIC SPACE}", url, url, f" {url}\xa0", url.upper()
            ),
            "furnished": self.pick(
                None, "", " FULLY furnished\xa0", "semi  furnished", "Unfurnished"
            ),
            "sumber_data": self.pick(None, "", "Agen BROKER", "portal"),
            "kondisi_properti": self.pick(
                None, "", " Bagus ", "BARU direnovasi", "bagus  sekali", "Baru"
            ),
        }
        mutated_row = row | self.some(text_fields)
        for name in NUMERIC_COLUMNS:
            edge_cases = (
                NUMBER_TEXTS
                if as_text
                else (
                    EDGE_CASE_DOUBLES
                    if LISTING_TYPES[name] == "double"
                    else EDGE_CASE_INTEGERS
                )
            )
            mutated_row[name] = self.mostly(row[name], *edge_cases, odd_share=0.07)
        return mutated_row

    def portal_listings(self) -> list[dict]:
        source_rows = self.rows("portal_listings")
        rows = []
        regions = sorted({search["search_region"] for search in self.searches})
        for row_id in self.ids:
            snapshot_id = self.mostly(8, 1, 2, 3)
            region = self.pick(
                *regions, *([None, "zona timur"] if snapshot_id in (3, 8) else [])
            )
            keys = {
                "row_id": row_id,
                "snapshot_id": snapshot_id,
                "wilayah_scraping": region,
            }
            rows.append(self.listing(self.pick(*source_rows), as_text=False) | keys)
        return rows

    def json_field(self):
        value, formatted = self.random.choices(JSON_VALUES, k=2)
        return self.pick(
            value, {"value": value}, {"value": value, "formattedValue": formatted}
        )

    def json_text(self):
        return self.pick(self.title(), self.title().strip(), self.pick(*JSON_VALUES))

    def json_pin(self):
        keys = ("latitude", "lat", "longitude", "lon", "lng")
        return self.pick(
            self.json_field(), self.some({key: self.json_field() for key in keys})
        )

    def advert(self) -> dict:
        text = self.json_text
        keys = (
            "bedrooms",
            "bathrooms",
            "floors",
            "tier",
            "carports",
            "garages",
            "furnishing",
            "furnished",
        )
        attributes = self.some({key: self.json_field() for key in keys})
        for key in ("landSize", "buildingSize"):
            attributes[key] = self.pick(90, "120", {"value": 75.5}, self.json_field())
        for key in ("residentialFacilities", "roomFacilities"):
            attributes[key] = self.pick(
                text(), self.some({"value": text(), "formattedValue": text()})
            )
        locations = [{"name": "A"}, "B", {"name": text()}, {"name": "a"}, {"name": "A"}]
        optional_fields = {
            "url": self.pick("http://other.example/1", "x", *JSON_VALUES),
            "title": text(),
            "shortDescription": text(),
            "overview": self.pick(text(), [text(), text()]),
            "location": self.pick({"text": text()}, text()),
            "locations": self.pick(text(), locations, [{"name": ""}]),
            "address": text(),
            "locationPin": self.json_pin(),
            "coordinate": self.json_pin(),
        }
        price_fields = self.some(
            {"offer": self.pick(*PRICES, *JSON_VALUES), "display": self.pick(*PRICES)}
        )
        price = self.pick(price_fields, self.pick(*PRICES), 10**9)
        return {
            "slug": self.slug(),
            "price": price,
            "attributes": attributes,
            **self.some(optional_fields),
        }

    def listing_object(self, object_id: int) -> dict:
        text = json.dumps(
            self.advert()
            | self.mostly({}, {"slug": self.pick(*JSON_VALUES)}, odd_share=0.2)
        )
        payload = self.mostly(
            text,
            None,
            "",
            "[]",
            "7",
            text[:-9],
            text + "x",
            text + "]",
            f" {text}\n",
            f"[{text}]",
        )
        return {
            "object_id": object_id,
            "snapshot_id": self.pick(1, 8),
            "payload": payload,
        }

    def html(self) -> str:
        objects = []
        for _ in range(self.pick(0, 0, 2, 4, 6)):
            advert = self.advert() | self.mostly(
                {}, {"similar": [self.advert()], "after": "}"}
            )
            text = json.dumps(
                advert, separators=(",", ":"), ensure_ascii=self.chance(0.5)
            )
            objects.append(
                self.mostly(
                    text,
                    text[:-1],
                    text.replace(",", ";", 1),
                    text.replace("hos", "aps"),
                )
            )
        payload = '4:{"listings":[' + ",".join(objects) + "]}\n"
        offsets = [
            0,
            *sorted(self.random.choices(range(len(payload)), k=2)),
            len(payload),
        ]
        chunks = [
            json.dumps(payload[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        chunks += self.mostly([], [self.pick(*MALFORMED_CHUNKS)], odd_share=0.2)
        return "".join(
            f"<script>self.__next_f.push([1,{self.pick('', ' ')}{chunk}])</script>"
            for chunk in chunks
        )

    def page(self, fetch_id: int) -> dict:
        search = self.pick(*self.searches[::4])
        url = f"https://listings.example/jual/surabaya/{search['slug']}/rumah/?page={self.random.randint(0, 6)}"
        default_and_edge_cases = {
            "request_url": [
                url,
                url + "\n",
                url + "&x=1",
                url + "0" * 9,
                url.upper(),
                "",
                url.replace("=", "=00"),
            ],
            "final_url": [url, None, url.upper()],
            "status": [200, None, 0, 500, 404, 429],
            "title": [
                f"Rumah {search['district'].upper()}",
                None,
                "",
                "Beranda",
                "Just A Moment...",
            ],
            "html": [self.html(), None],
        }
        return {
            "fetch_id": fetch_id,
            "snapshot_id": self.pick(1, 2, 3, 4, 5, 5, 6, 7, 7, 99),
            "fetched_at": FIRST_FETCH_TIME
            + datetime.timedelta(minutes=self.random.randint(0, 300)),
            **{
                name: self.mostly(*values, odd_share=0.03)
                for name, values in default_and_edge_cases.items()
            },
        }

    def csv_file(self, file_id: int, listings: list[dict]) -> dict:
        shuffled_columns = self.random.sample(
            [*LISTING_COLUMNS, "kondisi_properti", "Harga", "extra, quoted"], 19
        )
        header = self.pick(LISTING_COLUMNS, shuffled_columns)
        line_end = self.pick("\n", "\r\n")
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=self.pick(csv.QUOTE_MINIMAL, csv.QUOTE_ALL),
        )
        writer.writerow(header)
        for listing in self.random.sample(listings, self.pick(0, 8, 20)):
            cells = [
                self.mostly(listing.get(name), *EDGE_CASE_CELLS, odd_share=0.05)
                for name in header
            ]
            writer.writerow(
                self.mostly(
                    cells, cells[:3], [""], [*cells, ""], [*cells, "x"], odd_share=0.15
                )
            )
            buffer.write(self.mostly("", line_end))
        prefix = self.pick("", "\N{ZERO WIDTH NO-BREAK SPACE}", line_end)
        body = prefix + self.pick(
            buffer.getvalue(), buffer.getvalue().removesuffix(line_end)
        )
        return {
            "file_id": file_id,
            "source_name": self.pick(*SOURCE_NAMES),
            "body": self.mostly(body, ""),
        }

    def dataset(self, name: str) -> list[dict]:
        rows = [row for row in self.rows(name) if self.chance(0.97)]
        for row in rows:
            for key in (
                "harga",
                "luas_tanah",
                "carport",
                "latitude",
                "jarak_ke_pusat_kota",
            ):
                row[key] = self.mostly(
                    row.get(key), *INVALID_DOUBLES[1:], odd_share=0.03
                )
            row["furnished"] = self.mostly(
                row["furnished"], None, "", "it's ${x}\\", "é", odd_share=0.05
            )
            row["taman"] = None
        return rows

    def prediction_log(self) -> list[dict]:
        rows = []
        for prediction_id, row in enumerate(self.rows("prediction_log")):
            corrupt_field = {
                self.pick("harga", "pred_log"): self.pick(*INVALID_DOUBLES, 800.0)
            }
            rows.append(
                row | {"prediction_id": prediction_id} | self.mostly({}, corrupt_field)
            )
        singleton_group_row = rows[0] | {
            "prediction_id": -1,
            "model": "lone",
            "harga": 1e9,
            "pred_log": 20.0,
        }
        return [*rows, *rows[:20], singleton_group_row]

    def tables(self) -> dict[str, list[dict]]:
        broker_rows = [
            self.listing(row, as_text=True)
            for row in self.random.choices(self.rows("broker_listings"), k=300)
        ]
        pages = [self.page(fetch_id) for fetch_id in self.ids[:350]]
        return {
            "districts": self.districts,
            "search_districts": self.searches,
            "run_history": self.rows("run_history"),
            "portal_listings": self.portal_listings(),
            "broker_listings": [
                row | {"row_id": row_id}
                for row, row_id in zip(broker_rows + broker_rows[:40], self.ids)
            ],
            "listing_files": [
                self.csv_file(file_id, broker_rows) for file_id in self.ids[:45]
            ],
            "listing_objects": [
                self.listing_object(object_id) for object_id in self.ids
            ],
            "crawl_snapshots": [
                {
                    "snapshot_id": snapshot_id,
                    "snapshot_date": FIRST_FETCH_TIME.date(),
                    "target_rows": target_rows,
                    "max_pages": max_pages,
                }
                for snapshot_id, target_rows, max_pages in SNAPSHOT_SETTINGS
            ],
            "page_log": pages + pages[:30],
            "prediction_log": self.prediction_log(),
            "baseline_dataset": self.dataset("baseline_dataset"),
            "engineered_dataset": self.dataset("engineered_dataset"),
        }


def write_edge_case_tables(source: Path, target: Path, seed: int = 0) -> None:
    """Write edge-case tables to ``target``, using the schemas of the tables in ``source``."""
    for name, rows in _EdgeCaseGenerator(source, seed).tables().items():
        schema = pq.read_schema(source / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            target / f"{name}.parquet",
            row_group_size=200,
        )
