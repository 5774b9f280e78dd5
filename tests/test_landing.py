"""Tests for compressed CSV input and the landing job. The files are synthetic, and some are intentionally corrupt."""

import bz2
import datetime
import gzip
import os

import pytest

from griya import cli
from griya.plans.land import LandingStore, land_files
from griya.schema import DataError
from griya.sources.batches import BatchStore
from griya.sources.workspace import Workspace, read_datasets
from tests.support import column

BODY = '\ufeffjudul_listing,harga\r\n"Rumah, ""baru""\nasri",1.5E9\n\nRuko,nego\nToo,many,cells\n'.encode()
LONG_BODY = b"harga\n" + b"".join(
    b"%d\n" % (number * 7919 % 10007) for number in range(40_000)
)


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)


def flip_bit(content):
    return content[:500] + bytes([content[500] ^ 1]) + content[501:]


def test_compressed_records_with_extra_fields_raise_unless_quarantined(spark, tmp_path):
    body = b"file_id,record_no,harga\n1,1,5\n1,2,6,7\n1,3,8\n"
    write_files(
        tmp_path,
        {f"{name}.csv.gz": gzip.compress(body) for name in ("baseline", "engineered")},
    )
    with pytest.raises(DataError, match="Record 2 of baseline.csv.gz"):
        read_datasets(spark, str(tmp_path))
    quarantine = Workspace(spark, str(tmp_path / "out")).quarantine
    assert column(
        read_datasets(spark, str(tmp_path), quarantine).engineered, "harga", "record_no"
    ) == [5, 8]
    assert quarantine.read("overlong_baseline").collect() == [
        ("baseline.csv.gz", 2, "1,2,6,7")
    ]


def test_landing_tracks_file_status_and_loads_exactly_once(
    spark, tmp_path, monkeypatch, capsys
):
    inbox = tmp_path / "inbox"
    landing = LandingStore(spark, str(tmp_path / "store"))
    dated_file = "portal_raw_2026-01-05/1.csv"
    truncated_file = "broker/4.csv.gz"
    cases = {
        dated_file: (BODY, "loaded", 2),
        f"{dated_file}.gz": (gzip.compress(BODY), "refused", 0),
        "portal_raw_2026-02-30.csv.bz2": (bz2.compress(BODY), "loaded", 2),
        "broker/3.csv": (b"", "loaded", 0),
        truncated_file: (gzip.compress(LONG_BODY)[:-9], "damaged", 0),
        "broker/5.csv.bz2": (flip_bit(bz2.compress(LONG_BODY)), "damaged", 0),
        "broker/6.csv.gz": (flip_bit(gzip.compress(LONG_BODY)), "damaged", 0),
        "broker/_7.csv": (BODY, "refused", 0),
        "broker/8.xlsx": (b"PK", "refused", 0),
        "Broker/9.csv": (BODY, "refused", 0),
    }
    write_files(
        inbox,
        {name: content for name, (content, *_) in cases.items()}
        | {"broker/_SUCCESS": b""},
    )
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(BatchStore, "_commit", lambda *_: 1 / 0)
        land_files(spark, str(inbox), landing.root)
    assert landing.records().count() == 0

    entries = land_files(spark, str(inbox), landing.root).collect()
    assert {row.file_name: (row.status, row.n_loaded) for row in entries} == {
        n: case[1:] for n, case in cases.items()
    }
    assert all((row.reason is None) == (row.status == "loaded") for row in entries)
    assert (
        sum(row.n_overlong for row in entries)
        == landing.overlong().filter("record_no = 3").count()
        == 2
    )
    records = landing.records().select(
        "file_id", "record_no", "feed", "snapshot_date", "compression", "harga"
    )
    expected = [
        (0, 1, "portal", None, "bzip2", 1.5e9),
        (1, 1, "portal", datetime.date(2026, 1, 5), "none", 1.5e9),
    ]
    assert sorted(records.filter("record_no = 1").collect()) == expected

    # Corrupt a loaded file while preserving its size and mtime to verify that it is not read again.
    loaded_path = inbox / "portal_raw_2026-02-30.csv.bz2"
    original_stat = loaded_path.stat()
    loaded_path.write_bytes(bytes(original_stat.st_size))
    os.utime(loaded_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_files(inbox, {dated_file: BODY, truncated_file: gzip.compress(LONG_BODY)})
    rerun_entries = land_files(spark, str(inbox), landing.root).collect()
    assert {row.file_name: row.reason for row in rerun_entries} == {
        dated_file: "already loaded",
        truncated_file: None,
    }
    cli.main(["land", "--deliveries", str(inbox), "--store", landing.root])
    assert "refused" not in capsys.readouterr().out
    assert landing.records().count() == 4 + 40_000
