"""Tests for reading CSV input. The files are synthetic, and some are intentionally malformed."""

import csv
import math
import random

import pytest

from griya.operators import csv_records
from griya.schema import LISTING_COLUMNS, DataError
from griya.sources import files
from tests.support import column, create_table_df


def test_quote_left_unclosed_past_max_record_size_raises(spark, tmp_path):
    (tmp_path / "part.csv").write_text('harga\n"1\n' + "2\n" * 500 + '3"\n')
    with pytest.raises(DataError, match="Record 1 .* unclosed"):
        csv_records.parse_lines(spark.read.text(str(tmp_path)), max_record_bytes=100)


def test_strict_validation_reports_missing_columns(spark):
    valid_file = {
        "file_id": 1,
        "source_name": "broker",
        "body": ",".join(LISTING_COLUMNS),
    }
    assert (
        csv_records.validate_files(
            create_table_df(spark, "listing_files", [valid_file]), strict=True
        )
        .first()
        .resumable
    )
    invalid_file = valid_file | {"body": ",".join(LISTING_COLUMNS[2:])}
    with pytest.raises(DataError, match="harga,judul_listing"):
        csv_records.validate_files(
            create_table_df(spark, "listing_files", [invalid_file]), strict=True
        )
