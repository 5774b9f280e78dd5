"""The command line: collect or land listings, prepare datasets, train models, price houses, export and tidy up."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from griya import surabaya
from griya.market import City, CrawlDefaults
from griya.ml.budget import BRIEF, FULL, TRIAL, Budget
from griya.ml.model import PriceModel
from griya.operators import csv_records
from griya.operators.datasets import DatasetPair
from griya.operators.feeds import normalize_feed
from griya.operators.frames import create_small_df, summarize
from griya.plans import maintain, stages
from griya.plans.collect import collect
from griya.plans.land import land_files
from griya.plans.score import price_listings
from griya.plans.train import select_and_train, train
from griya.session import allow_duplicate_json_keys, start_session
from griya.sources import csv_folders, tables
from griya.sources.scratch import store
from griya.sources.workspace import MODEL, RESULT_TABLES, Workspace

_BUDGETS = {"full": FULL, "brief": BRIEF, "trial": TRIAL}
_SOURCE_HELP = "a *.parquet table with a row_id, or a CSV file or folder"


def _load_city(spark: SparkSession, options: argparse.Namespace) -> City:
    return tables.read_city(spark, options.market) if options.market else surabaya.CITY


def _resolve_source(spark: SparkSession, path: str | None) -> DataFrame | str | None:
    return (
        spark.read.parquet(path)
        if path and path.rstrip("/").endswith(".parquet")
        else path
    )


def _run_collect(spark: SparkSession, options: argparse.Namespace) -> None:
    portal = (
        tables.read_portal(spark, options.market) if options.market else surabaya.PORTAL
    )
    settings_schema = tables.SCHEMAS["crawl_snapshots"]
    if options.settings:
        settings_df = spark.read.schema(settings_schema).parquet(options.settings)
    else:
        settings_df = create_small_df(spark, [], settings_schema)
    appended_df = collect(
        spark.read.schema(tables.SCHEMAS["page_log"]).parquet(options.pages),
        settings_df,
        options.output,
        earlier=spark.read.parquet(options.stored) if options.stored else None,
        portal=replace(portal, base_url=options.base_url),
        defaults=CrawlDefaults(options.target, options.max_pages),
    )
    rejected_df = Workspace(spark, options.output).reports.read("refused_snapshots")
    print(
        f"Appended {appended_df.count()} listings; refused {rejected_df.count()} snapshots."
    )


def _get_budget(options: argparse.Namespace) -> Budget:
    return _BUDGETS[options.budget]


def _show_models(spark: SparkSession, options: argparse.Namespace) -> None:
    Workspace(spark, options.output).results.read(MODEL).drop("budget").orderBy(
        "model", "scenario"
    ).show()


def _run_study(spark: SparkSession, options: argparse.Namespace) -> None:
    train_fn = select_and_train if options.select else train
    train_fn(
        spark,
        options.datasets,
        options.output,
        options.version,
        _get_budget(options),
        strict=not options.quarantine,
    )
    _show_models(spark, options)


def _run_stage(spark: SparkSession, options: argparse.Namespace) -> None:
    stages.run_stage(
        spark,
        options.command,
        options.output,
        portal=_resolve_source(spark, options.portal),
        broker=_resolve_source(spark, options.broker),
        deliveries=options.deliveries,
        version=options.version,
        city=_load_city(spark, options),
        budget=_get_budget(options),
    )
    if options.command != stages.PREPARE:
        _show_models(spark, options)


def _run_predict(spark: SparkSession, options: argparse.Namespace) -> None:
    listings = _resolve_source(spark, options.listings)
    workspace = Workspace(spark, options.output)
    if isinstance(listings, str):
        records_df = store(csv_folders.read_records(spark, listings))
        workspace.quarantine.publish(
            {"unpriced_records": csv_records.overlong(records_df)}
        )
        listings = csv_records.filter_well_formed(records_df)
    model = PriceModel.load(spark, workspace.model_folder)
    price_listings(
        normalize_feed(listings, "portal"), model, _load_city(spark, options)
    ).drop("feed").write.parquet(options.to)


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    workspace = Workspace(spark, options.output)
    if not (snapshots_df := workspace.snapshots.read()).isEmpty():
        csv_folders.export(snapshots_df, f"{options.to}/snapshots")
    for table_store, table_names in (
        (workspace.datasets, DatasetPair._fields),
        (workspace.results, RESULT_TABLES),
    ):
        for table_name in table_names:
            if (table_df := table_store.read_if_present(table_name)) is not None:
                csv_folders.export(table_df, f"{options.to}/{table_name}")


def _run_land(spark: SparkSession, options: argparse.Namespace) -> None:
    entries_df = land_files(spark, options.deliveries, options.store)
    aggregations = {
        "files": "count(*)",
        "loaded": "sum(n_loaded)",
        "overlong": "sum(n_overlong)",
    }
    summarize(entries_df, ["status"], **aggregations).orderBy("status").show()


def _run_upkeep(spark: SparkSession, options: argparse.Namespace) -> None:
    compacted, expired = maintain.maintain_store(
        spark, options.store, options.max_file_rows, options.keep_versions
    )
    print(
        f"Merged the files of {len(compacted)} folders. No kept version needs these {len(expired.left)}:"
    )
    for folder in expired.left:
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output",
        required=True,
        help="folder of snapshots, datasets, results and model",
    )
    common_parser.add_argument(
        "--market",
        help="folder with districts and search_districts tables (default: Surabaya)",
    )
    training_parser = argparse.ArgumentParser(add_help=False)
    training_parser.add_argument(
        "--version",
        default=stages.DEFAULT_VERSION,
        help="name of this run in the history",
    )
    training_parser.add_argument(
        "--budget",
        choices=_BUDGETS,
        default="full",
        help="size of selection and tuning",
    )
    parser = argparse.ArgumentParser(prog="griya", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparser = subparsers.add_parser(
        "collect",
        parents=[common_parser],
        help="turn stored search pages into new listings",
    )
    subparser.add_argument(
        "--pages", required=True, help="Parquet table of stored pages"
    )
    subparser.add_argument(
        "--settings",
        help="Parquet table with each snapshot's own date, target and page cap",
    )
    subparser.add_argument(
        "--stored",
        help="Parquet table of listings that the snapshots already hold elsewhere",
    )
    subparser.add_argument(
        "--target",
        type=int,
        default=CrawlDefaults.target_rows,
        help="listings wanted per snapshot",
    )
    subparser.add_argument(
        "--max-pages",
        type=int,
        default=CrawlDefaults.max_pages,
        help="page cap per district",
    )
    subparser.add_argument(
        "--base-url",
        default=surabaya.PORTAL.base_url,
        help="prefix for relative advert links",
    )
    subparser.set_defaults(run=_run_collect)

    help_by_stage = {
        stages.PREPARE: "clean the listings and write the paired datasets",
        stages.TRAIN: "tune and compare the models on the datasets last written",
        stages.BOTH: "prepare, then train",
    }
    for stage, help_text in help_by_stage.items():
        subparser = subparsers.add_parser(
            stage, parents=[common_parser, training_parser], help=help_text
        )
        subparser.add_argument(
            "--portal", help=f"{_SOURCE_HELP} (default: the newest snapshot)"
        )
        subparser.add_argument(
            "--broker", help=f"{_SOURCE_HELP} (default: broker/ in the deliveries)"
        )
        subparser.add_argument(
            "--deliveries",
            help="folder with portal_raw_* snapshots and a broker folder",
        )
        subparser.set_defaults(run=_run_stage)

    subparser = subparsers.add_parser(
        "study",
        parents=[common_parser, training_parser],
        help="train on datasets from elsewhere",
    )
    subparser.add_argument(
        "--datasets",
        required=True,
        help="folder with a Parquet or CSV pair of datasets",
    )
    subparser.add_argument(
        "--select", action="store_true", help="choose the optional feature groups first"
    )
    subparser.add_argument(
        "--quarantine",
        action="store_true",
        help="set unpaired rows aside instead of stopping",
    )
    subparser.set_defaults(run=_run_study)

    subparser = subparsers.add_parser(
        "predict",
        parents=[common_parser],
        help="price raw listings with the saved model",
    )
    subparser.add_argument("--listings", required=True, help=_SOURCE_HELP)
    subparser.add_argument(
        "--to", required=True, help="new folder for the Parquet table of prices"
    )
    subparser.set_defaults(run=_run_predict)

    subparser = subparsers.add_parser(
        "export",
        parents=[common_parser],
        help="copy snapshots, datasets and results to CSV",
    )
    subparser.add_argument(
        "--to", required=True, help="new folder that gets one subfolder per table"
    )
    subparser.set_defaults(run=_run_export)

    subparser = subparsers.add_parser(
        "land", help="load new CSV files, plain or compressed, into a typed store"
    )
    subparser.add_argument(
        "--deliveries",
        required=True,
        help="folder with portal_raw_* snapshots and a broker folder",
    )
    subparser.add_argument(
        "--store",
        required=True,
        help="folder of the records, the ledger and the quarantine",
    )
    subparser.set_defaults(run=_run_land)

    subparser = subparsers.add_parser(
        "upkeep", help="merge a store's small files, and list what may be deleted"
    )
    subparser.add_argument(
        "--store", required=True, help="a snapshot, landing, dataset or result store"
    )
    subparser.add_argument(
        "--max-file-rows",
        type=int,
        default=maintain.MAX_FILE_ROWS,
        help="rows per data file",
    )
    subparser.add_argument(
        "--keep-versions",
        type=int,
        default=maintain.RETAINED_VERSIONS,
        help="versions that stay",
    )
    subparser.set_defaults(run=_run_upkeep)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, starting a new session if needed."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("griya").setLevel(logging.INFO)
    options.run(
        allow_duplicate_json_keys(SparkSession.getActiveSession() or start_session()),
        options,
    )
