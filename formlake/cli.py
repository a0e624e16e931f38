"""The command line: create and sync a warehouse, query it, or run a ready-made job."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import timedelta
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from formlake import plans
from formlake.operators.erasure import write_cleaned_archive
from formlake.schemas import DATA_TABLES, KEY_CHANGES, TRACKED_FIELDS
from formlake.session import APPLICATION_SETTINGS
from formlake.sources.folder import TableFolder
from formlake.sources.service import LiveService, ServiceClient
from formlake.sources.sql_database import SqlDatabase
from formlake.warehouse import merging, nps_series
from formlake.warehouse.catalog import Warehouse
from formlake.warehouse.compaction import TARGET_BYTES
from formlake.warehouse.reporting import tracked_overview
from formlake.warehouse.retry import retry_quarantined
from formlake.warehouse.sql_warehouse import SqlWarehouse, import_tables
from formlake.warehouse.sync import sync

TOKEN_VARIABLE = "FORMLAKE_TOKEN"


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.database.startswith("jdbc:"):
        SqlWarehouse(SqlDatabase(spark, args.database, args.prefix)).create()
    else:
        attach_paths = args.attach and TableFolder(spark, args.attach).paths()
        Warehouse(spark, args.database, args.prefix).create(
            args.location, args.buckets, attach_paths
        )


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    source = args.replies
    if args.service:
        client = ServiceClient(args.service, os.environ[TOKEN_VARIABLE])
        source = LiveService(spark, client, args.landing, args.connections)
    report = sync(
        spark,
        source,
        args.database,
        args.prefix,
        restart=args.restart,
        dry_run=args.dry_run,
        update=args.update,
        cursors_per_form=args.cursors_per_form,
        look_back=timedelta(hours=args.look_back),
    )
    for table_name, fetched_count in report.fetched.items():
        print(
            f"{table_name}: {fetched_count} fetched, {report.added.get(table_name, 0)} added"
        )
    if args.store_nps_daily and report.fetched["answers"] and not args.dry_run:
        merging.store_nps_daily(Warehouse(spark, args.database, args.prefix))


def _mirror_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    database = SqlDatabase(spark, args.url, args.prefix)
    if args.create_tables:
        for table in DATA_TABLES:
            database.create_table(table)
    for table_name, added_count in database.mirror(
        Warehouse(spark, args.database, args.prefix).tables()
    ).items():
        print(f"{table_name}: {added_count} added")


def _import_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    database = SqlDatabase(spark, args.url, args.source_prefix)
    import_tables(database, Warehouse(spark, args.database, args.prefix), args.parts)


def _retry_quarantined(spark: SparkSession, args: argparse.Namespace) -> None:
    for table_name, added_count in retry_quarantined(
        Warehouse(spark, args.database, args.prefix)
    ).items():
        print(f"{table_name}: {added_count} added")


def _migrate_choices(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(
        merging.migrate_choices(Warehouse(spark, args.database, args.prefix)),
        args.output,
    )


def _apply_key_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    requests = spark.read.schema(KEY_CHANGES.ddl).parquet(args.requests)
    _write_or_show(
        args.change(Warehouse(spark, args.database, args.prefix), requests), args.output
    )


def _erase_from_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    pages = TableFolder(spark, args.replies).read("response_pages")
    requests = spark.read.schema(KEY_CHANGES.ddl).parquet(args.requests)
    cleaned_pages = write_cleaned_archive(
        pages, requests, f"{args.target}/response_pages.parquet"
    )
    _write_or_show(
        cleaned_pages.filter("action != 'unchanged'").select(
            "page_id", "action", "erased"
        ),
        args.output,
    )


def _store_item_history(spark: SparkSession, args: argparse.Namespace) -> None:
    definitions = TableFolder(spark, args.replies).read("form_definitions")
    merging.store_item_history(
        Warehouse(spark, args.database, args.prefix), definitions
    )


def _refresh_nps(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.database, args.prefix)
    if not warehouse.exists(nps_series.NPS_SERIES):
        nps_series.store_series(warehouse, args.parts)
    _write_or_show(nps_series.refresh_series(warehouse), args.output)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    tracked_fields = spark.read.schema(TRACKED_FIELDS.ddl).parquet(args.tracked)
    _write_or_show(
        tracked_overview(Warehouse(spark, args.database, args.prefix), tracked_fields),
        args.output,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    spark.catalog.setCurrentDatabase(args.database)
    _write_or_show(spark.sql(args.statement), args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.database, args.prefix)
    for run in warehouse.compact(
        args.target_mb << 20, args.fold_edits, adopt=args.adopt
    ):
        print(
            f"{run.table_name}: {run.files_before} files before, {run.files_after} after"
        )


def _list_unused_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.database, args.prefix)
    nps_paths = (
        warehouse.unused_files(nps_series.NPS_SERIES)
        if warehouse.exists(nps_series.NPS_SERIES)
        else []
    )
    superseded_paths = (
        row.path for row in warehouse.superseded_files().toLocalIterator()
    )
    for path in chain(warehouse.unused_folders(), superseded_paths, nps_paths):
        print(path)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(plans.discover_jobs()[args.job](spark, args.folder), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="formlake",
        description=__doc__,
        epilog="@FILE reads further arguments from a file, one per line; later arguments win.",
        fromfile_prefix_chars="@",
    )
    commands = parser.add_subparsers(required=True)

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--database",
        required=True,
        help="a database in Spark's catalog; create and sync also take a JDBC URL",
    )
    warehouse.add_argument(
        "--prefix", default="", help="put before the name of every table and view"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; by default the top is shown",
    )
    changes = argparse.ArgumentParser(add_help=False, parents=[output])
    changes.add_argument(
        "requests",
        help="Parquet with their change_id, entity, operation, old_id and new_id",
    )

    create = commands.add_parser(
        "create",
        parents=[warehouse],
        help="set up or EMPTY a warehouse, keeping its log",
    )
    create.add_argument("--location", help="the folder of a new database")
    create.add_argument(
        "--buckets",
        type=int,
        help="bucket responses and answers, for joins without a shuffle",
    )
    create.add_argument(
        "--attach",
        metavar="FOLDER",
        help="start from these data tables, without copying them",
    )
    create.set_defaults(command=_create_warehouse)

    load = commands.add_parser(
        "sync", parents=[warehouse], help="add what is new at the source"
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--service",
        metavar="URL",
        help=f"the service's API; its token is read from {TOKEN_VARIABLE}",
    )
    source.add_argument(
        "--replies", metavar="FOLDER", help="replies that were landed earlier"
    )
    load.add_argument(
        "--landing", metavar="FOLDER", help="where the service's raw replies are kept"
    )
    load.add_argument(
        "--connections",
        type=int,
        default=8,
        help="how many calls to the service run at a time",
    )
    load.add_argument(
        "--restart",
        action="store_true",
        help="ignore the cursors and read everything again",
    )
    load.add_argument(
        "--dry-run",
        action="store_true",
        help="extract and count, but leave the warehouse alone",
    )
    load.add_argument(
        "--update", action="store_true", help="let fetched rows replace stored ones"
    )
    load.add_argument(
        "--cursors-per-form",
        action="store_true",
        help="start each form from its own newest times",
    )
    load.add_argument(
        "--look-back",
        type=float,
        default=0,
        metavar="HOURS",
        help="start this much before the cursors",
    )
    load.add_argument(
        "--store-nps-daily",
        action="store_true",
        help="rebuild nps_daily_mv if answers came",
    )
    load.set_defaults(command=_sync)

    mirror = commands.add_parser(
        "mirror", parents=[warehouse], help="copy new rows to an SQL database"
    )
    mirror.add_argument("url", help="its JDBC URL")
    mirror.add_argument(
        "--create-tables", action="store_true", help="needed the first time"
    )
    mirror.set_defaults(command=_mirror_tables)

    import_ = commands.add_parser(
        "import",
        parents=[warehouse],
        help="fill an empty warehouse from an SQL database",
    )
    import_.add_argument("url", help="its JDBC URL")
    import_.add_argument(
        "--source-prefix", default="", help="stands before the names of its tables"
    )
    import_.add_argument(
        "--parts", type=int, default=8, help="how many tasks read each table"
    )
    import_.set_defaults(command=_import_tables)

    retry = commands.add_parser(
        "retry", parents=[warehouse], help="load the quarantined rows that now fit"
    )
    retry.set_defaults(command=_retry_quarantined)

    migrate = commands.add_parser(
        "migrate-choices",
        parents=[warehouse, output],
        help="convert old choice answers",
    )
    migrate.set_defaults(command=_migrate_choices)

    delete = commands.add_parser(
        "delete",
        parents=[warehouse, changes],
        help="delete rows with all their dependants",
    )
    delete.set_defaults(command=_apply_key_changes, change=merging.apply_deletions)

    rekey = commands.add_parser(
        "rekey",
        parents=[warehouse, changes],
        help="change ids and all references to them",
    )
    rekey.set_defaults(command=_apply_key_changes, change=merging.apply_rekeys)

    erase = commands.add_parser(
        "erase",
        parents=[changes],
        help="copy archived pages without the deleted responses",
    )
    erase.add_argument("replies", help="the folder of landed replies")
    erase.add_argument("target", help="the folder for the cleaned pages")
    erase.set_defaults(command=_erase_from_archive)

    history = commands.add_parser(
        "item-history",
        parents=[warehouse],
        help="store every version of every question",
    )
    history.add_argument("replies", help="the folder of landed replies")
    history.set_defaults(command=_store_item_history)

    refresh = commands.add_parser(
        "refresh-nps",
        parents=[warehouse, output],
        help="update nps_series and list changes",
    )
    refresh.add_argument(
        "--parts", type=int, default=64, help="how many partitions a new series gets"
    )
    refresh.set_defaults(command=_refresh_nps)

    report = commands.add_parser(
        "report",
        parents=[warehouse, output],
        help="look tracked questions up in the views",
    )
    report.add_argument("tracked", help="Parquet with their form_id and field_name")
    report.set_defaults(command=_run_report)

    sql = commands.add_parser(
        "sql", parents=[warehouse, output], help="query the tables and views"
    )
    sql.add_argument("statement")
    sql.set_defaults(command=_run_sql)

    compact = commands.add_parser(
        "compact", parents=[warehouse], help="merge the small files of many syncs"
    )
    compact.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_BYTES >> 20,
        help="the size of the merged files",
    )
    compact.add_argument(
        "--fold-edits",
        action="store_true",
        help="also rewrite large files that hold outdated rows",
    )
    compact.add_argument(
        "--adopt",
        action="store_true",
        help="also copy attached files, to give them Bloom filters",
    )
    compact.set_defaults(command=_compact)

    unused = commands.add_parser(
        "unused",
        parents=[warehouse],
        help="list the folders and files that no table uses",
    )
    unused.set_defaults(command=_list_unused_paths)

    run = commands.add_parser(
        "run", parents=[output], help="run a ready-made job over a folder of tables"
    )
    run.add_argument(
        "job", choices=plans.discover_jobs(), metavar="job", help="one of %(choices)s"
    )
    run.add_argument("folder")
    run.set_defaults(command=_run_job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "service", None) and not (
        args.landing and os.environ.get(TOKEN_VARIABLE)
    ):
        parser.error(f"--service needs --landing and a token in {TOKEN_VARIABLE}")
    logging.basicConfig()
    logging.getLogger("formlake").setLevel(logging.INFO)

    # Register warehouse tables in the Hive metastore so they persist after this process exits.
    builder = SparkSession.builder.appName("formlake").config(map=APPLICATION_SETTINGS)
    args.command(
        (builder.enableHiveSupport() if "database" in args else builder).getOrCreate(),
        args,
    )
