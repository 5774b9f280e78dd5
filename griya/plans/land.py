"""Landing job: ingest delivered CSV files into a typed store exactly once, tracking each file in a ledger.

A run commits its records, ledger entries and quarantined records atomically as one store version.
An interrupted run therefore loads nothing, and the next run picks up the same files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from griya.functions.numbers import parse_decimal, finite_or_null
from griya.functions.sql import case_when, literal
from griya.functions.text import percent_decode
from griya.operators.frames import with_columns, join_lookup, project, summarize
from griya.schema import NUMERIC_COLUMNS, SOURCE_COLUMNS
from griya.sources import csv_folders, deliveries
from griya.sources.batches import BatchStore
from griya.sources.scratch import store

RECORD_TYPES = {
    "file_name": "string",
    "file_id": "bigint",
    "record_no": "bigint",
    "feed": "string",
    "snapshot_date": "date",
    "compression": "string",
    **{
        name: "double" if name in NUMERIC_COLUMNS else "string"
        for name in SOURCE_COLUMNS
    },
}
LEDGER_TYPES = {
    "run": "int",
    "file_name": "string",
    "bytes": "bigint",
    "modified": "timestamp",
    "status": "string",
    "reason": "string",
    "n_loaded": "bigint",
    "n_overlong": "bigint",
}
OVERLONG_TYPES = {
    "file_name": "string",
    "file_id": "bigint",
    "record_no": "bigint",
    "record": "string",
}

# Deduplication key for deliveries: the file name without its compression suffix.
_DELIVERY_KEY = f"regexp_replace(file_name, {literal(deliveries.CSV_ENDING)}, '.csv')"


@dataclass(frozen=True)
class LandingStore(BatchStore):
    """The tables written by the landing job to one directory."""

    def records(self) -> DataFrame:
        """Read the typed records, which are partitioned by feed and snapshot date."""
        return self.read("records", RECORD_TYPES)

    def ledger(self) -> DataFrame:
        """Read the status ('loaded', 'refused' or 'damaged') and reason for each new or changed file, per ``run``."""
        return self.read("ledger", LEDGER_TYPES)

    def overlong(self) -> DataFrame:
        """Read the raw records quarantined from loaded files for having more fields than the header."""
        return self.read("overlong", OVERLONG_TYPES)


def land_files(spark: SparkSession, delivery_dir: str, store_dir: str) -> DataFrame:
    """Incrementally load new files under ``delivery_dir`` and return their ledger entries.

    A file's source is its top-level directory, or its own name if it is in the root: 'broker', or 'portal_raw_'
    plus a date. Other sources, other formats and hidden files are rejected. Files in the ledger are skipped
    while their size and modification time are unchanged. A redelivered file is retried if it was corrupt,
    and rejected if it was already loaded.
    """
    landing = LandingStore(spark, store_dir)
    run_id = landing.contents().last_append + 1
    new_files = store(
        _validate_new_files(
            deliveries.list_files(spark, delivery_dir), landing.ledger()
        )
    )
    if not new_files.isEmpty():
        copies, decompressed = deliveries.plain_copies(
            new_files.filter("reason IS NULL"), delivery_dir
        )
        statuses = store(
            _with_status(new_files.join(decompressed, "file_name", "left"))
        )
        loaded = statuses.filter("status = 'loaded'").select(
            "file_name", "feed", "snapshot_date", "compression"
        )
        records = store(
            join_lookup(
                csv_folders.read_copies(spark, copies),
                loaded,
                ["file_name"],
                spread_by="record_no",
            )
        )
        counts = summarize(
            records,
            ["file_name"],
            n_loaded="count_if(NOT overlong)",
            n_overlong="count_if(overlong)",
        )
        entries = with_columns(
            statuses.join(counts, "file_name", "left"), run=str(run_id)
        ).fillna(0, ["n_loaded", "n_overlong"])
        tables = {
            "records": _cast_records(records.filter("NOT overlong")).select(
                *RECORD_TYPES
            ),
            "ledger": entries.select(*LEDGER_TYPES),
            "overlong": records.filter("overlong").select(*OVERLONG_TYPES),
        }
        landing.append(
            tables, partition_by={"records": ["feed", "snapshot_date"]}, number=run_id
        )
    return landing.ledger().filter(f"run = {run_id}")


def _validate_new_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return new and changed files with metadata parsed from their names and a rejection ``reason``, if any."""
    loaded = project(
        ledger.filter("status = 'loaded'"), delivery=_DELIVERY_KEY, had="true"
    )
    source_expr = f"substring_index(regexp_replace(file_name, {literal(deliveries.CSV_ENDING)}, ''), '/', 1)"
    changed = files.join(ledger, ["file_name", "bytes", "modified"], "left_anti")
    prefix = csv_folders.SNAPSHOT_PREFIX
    feed_rules = {
        "broker": f"source = '{csv_folders.BROKER_SOURCE}'",
        "portal": f"startswith(source, '{prefix}')",
    }
    file_metadata = with_columns(
        with_columns(
            changed, source=percent_decode(source_expr), delivery=_DELIVERY_KEY
        ).join(loaded, "delivery", "left"),
        feed=case_when(feed_rules),
        snapshot_date=f"try_cast(regexp_extract(source, '^{prefix}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})') AS date)",
        compression=deliveries.compression_of("file_name"),
        hidden="file_name RLIKE '(^|/)[_.]'",
    )
    rejection_rules = {
        "not a CSV file": "compression IS NULL",
        "hidden name": "hidden",
        "unknown source": "feed IS NULL",
        "already loaded": "had",
    }
    # Skip hidden non-CSV files, which are file system checksums and marker files.
    return with_columns(
        file_metadata.filter("NOT hidden OR compression IS NOT NULL"),
        reason=case_when(rejection_rules),
    )


def _with_status(files: DataFrame) -> DataFrame:
    """Set ``status`` and ``reason``, marking only the first valid file by name as loaded for each delivery key."""
    first_valid = "min(if(coalesce(reason, damage) IS NULL, file_name, NULL)) OVER (PARTITION BY delivery)"
    reason = f"coalesce(reason, damage, if(file_name = {first_valid}, NULL, 'already loaded'))"
    status = case_when(
        {"loaded": "reason IS NULL", "damaged": "damage IS NOT NULL"},
        otherwise="refused",
    )
    return with_columns(with_columns(files, reason=reason), status=status)


def _cast_records(records: DataFrame) -> DataFrame:
    parsed = with_columns(
        records, **{name: parse_decimal(name) for name in NUMERIC_COLUMNS}
    )
    return with_columns(
        parsed, **{name: finite_or_null(name) for name in NUMERIC_COLUMNS}
    )
