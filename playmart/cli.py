"""Command-line interface: ``python -m playmart <command> ...``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from playmart.analytics.dashboard import refresh_dashboard
from playmart.model import ARCHIVE, CATALOGUE, EVENTS
from playmart.plans import facts, full_load, lifecycle, repairs
from playmart.plans.incremental import run_increment
from playmart.plans.refresh import refresh_star
from playmart.quality import checks
from playmart.registry import discover_queries
from playmart.session import build_session
from playmart.sources.catalog import TransientCatalogError, register_tables, run_sql
from playmart.sources.compaction import TARGET_FILE_BYTES, compact_small_files
from playmart.sources.files import Location
from playmart.sources.layout import Layout
from playmart.sources.warehouse import MissingTableError, RejectedRowsError, Warehouse
from playmart.streaming.follow import STREAM_JOBS, follow_logs
from playmart.upkeep.comparison import compare_star_schemas
from playmart.upkeep.erasure import IncompleteErasureError, erase_users
from playmart.upkeep.rematching import rematch_plays

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, argparse.Namespace], None]

# Errors that are logged as a single line, without a traceback.
_EXPECTED_ERRORS = (
    checks.QualityError,
    IncompleteErasureError,
    MissingTableError,
    RejectedRowsError,
    TransientCatalogError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if checks fail or the command is rejected or incomplete."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        options.command(options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _run_warehouse_command(run: Command, options: argparse.Namespace) -> None:
    layout = Layout(options.period, options.buckets)
    run(Warehouse(build_session(options.master), options.warehouse, layout), options)


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of exported Parquet tables."""
    result = discover_queries()[options.name](
        build_session(options.master), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _reset(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Drop the staging and star tables and recreate them empty."""
    lifecycle.reset(warehouse)


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stage raw JSON, rebuild the star schema from it and check the result."""
    sources = options.logs, options.songs, _log_paths(warehouse, options)
    full_load.run_etl(
        warehouse, *sources, strict=options.strict, load_id=options.load_id
    )


def _increment(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Stage the new log files, load the plays above the high-water mark and check the result."""
    json_paths = _log_paths(warehouse, options)
    run_increment(
        warehouse, options.logs, options.songs, json_paths, strict=options.strict
    )


def _stage(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Overwrite the staging tables from raw JSON without changing the star schema."""
    json_paths = _log_paths(warehouse, options)
    full_load.stage_events(warehouse, options.logs, json_paths, strict=options.strict)
    full_load.stage_catalogue(warehouse, options.songs, strict=options.strict)


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge the staging tables into the star schema and check the result."""
    refresh_star(
        warehouse,
        *_read_staging_tables(warehouse),
        strict=options.strict,
        load_id=options.load_id,
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Update tables by streaming new log files from a folder."""
    json_paths = _log_paths(warehouse, options)
    follow_logs(warehouse, options.logs, options.jobs, json_paths, options.every)


def _reload(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Overwrite a date range of the fact table from staging."""
    date_range = options.first_day, options.last_day
    facts.reload_days(
        warehouse, *_read_staging_tables(warehouse), *date_range, strict=options.strict
    )
    repairs.repair_time(warehouse)


def _repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Repair duplicate plays, duplicate keys and missing dimension rows, and check the result."""
    repairs.repair_star(warehouse)


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the data quality checks and exit with an error if any fails."""
    checks.run_quality_gate(
        warehouse.star(), checks.named(*options.only) if options.only else checks.CHECKS
    )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rewrite the star tables in their storage layout, compacting small files."""
    lifecycle.compact(warehouse, min_folders=options.min_folders)


def _merge_files(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact the small files of every table and quarantine, skipping large files."""
    for table in filter(warehouse.exists, warehouse.tables()):
        compact_small_files(warehouse, table, options.file_mb << 20)


def _rematch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Backfill the ids of unmatched plays whose songs are now in the staged catalogue."""
    events, catalogue = _read_staging_tables(warehouse)
    if options.archive:
        events = warehouse.spark.read.schema(ARCHIVE.schema).parquet(options.archive)
    rematch_plays(warehouse, events, catalogue).groupBy("outcome").count().show()


def _compare(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compare the star schema with another warehouse's and write the differences there."""
    other = Warehouse(warehouse.spark, options.rebuilt)
    compare_star_schemas(warehouse.star(), other.star(), other).orderBy(
        "table_name", "status"
    ).show(25)


def _erase(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Erase users from all tables, and print the old folders that must still be removed."""
    users = warehouse.spark.createDataFrame(
        [(user,) for user in options.users], "user_id bigint"
    )
    if remaining_paths := erase_users(warehouse, users):
        print("\n".join(remaining_paths))
        raise IncompleteErasureError(
            f"Remove the {len(remaining_paths)} paths printed to finish the erasure"
        )


def _register(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Register the star tables in a metastore database."""
    register_tables(warehouse, options.database)


def _list_unused_folders(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print the folders that no current table references, without deleting them."""
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _report_quarantine(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Print quarantined record counts by table and rejection reason."""
    lifecycle.summarise_quarantine(warehouse).orderBy("table_name").show(options.rows)


def _dashboard(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish the five dashboard panels and print their metrics."""
    refresh_dashboard(warehouse).orderBy("panel", "ordinal").show(
        options.rows, truncate=False
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run SQL over the star tables and print the first rows."""
    run_sql(warehouse, options.statement).show(options.rows, truncate=False)


def _read_staging_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.read(EVENTS), warehouse.read(CATALOGUE)


def _log_paths(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, str]:
    if not options.log_paths:
        return full_load.DEFAULT_LOG_PATHS
    mapping = json.loads(Location(warehouse.spark, options.log_paths).read_text())
    if "jsonpaths" in mapping:
        return dict(zip(EVENTS.columns, mapping["jsonpaths"], strict=True))
    return mapping


def _build_parser() -> argparse.ArgumentParser:
    (
        session_args,
        warehouse_args,
        log_args,
        song_args,
        strict_args,
        resume_args,
        display_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    session_args.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder or URI of the warehouse"
    )
    warehouse_args.add_argument(
        "--period",
        choices=("day", "month", "year"),
        default=Layout.period,
        help="time per folder in tables that this command creates",
    )
    warehouse_args.add_argument(
        "--buckets",
        type=int,
        default=Layout.buckets,
        help="user buckets in such tables",
    )
    log_args.add_argument(
        "--logs", required=True, help="folder of JSON-lines activity logs"
    )
    log_args.add_argument(
        "--log-paths",
        help='JSON file of paths by event column, or of {"jsonpaths": [...]} in column order',
    )
    song_args.add_argument(
        "--songs", required=True, help="folder of one-object JSON song files"
    )
    strict_args.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )
    resume_args.add_argument(
        "--load-id", help="name of this delivery; repeat it to resume"
    )
    display_args.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="playmart")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, parents=[session_args, warehouse_args, *parents], help=run.__doc__
        )
        command.set_defaults(command=partial(_run_warehouse_command, run))
        return command

    add_command("reset", _reset)
    add_command("load", _load, log_args, song_args, strict_args, resume_args)
    add_command("increment", _increment, log_args, strict_args).add_argument(
        "--songs", help="folder of a complete new catalogue, to be merged first"
    )
    add_command("stage", _stage, log_args, song_args, strict_args)
    add_command("refresh", _refresh, strict_args, resume_args)
    stream = add_command("stream", _stream, log_args)
    stream.add_argument("jobs", nargs="+", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help='such as "5 minutes"; without it, catch up and end'
    )
    reload = add_command("reload", _reload, strict_args)
    reload.add_argument("first_day", type=date.fromisoformat)
    reload.add_argument("last_day", type=date.fromisoformat)
    add_command("repair", _repair)
    add_command("check", _check).add_argument(
        "--only",
        nargs="+",
        choices=[check.name for check in checks.CHECKS],
        metavar="CHECK",
    )
    add_command("compact", _compact).add_argument(
        "--min-folders", type=int, default=1, help="leave periods in fewer pieces alone"
    )
    add_command("merge-files", _merge_files).add_argument(
        "--file-mb", type=int, default=TARGET_FILE_BYTES >> 20
    )
    add_command("rematch", _rematch).add_argument(
        "--archive",
        help="Parquet table of staged events to use instead of the staging table",
    )
    add_command("compare", _compare).add_argument(
        "rebuilt", help="folder or URI of the other warehouse"
    )
    add_command("erase", _erase).add_argument(
        "users", nargs="+", type=int, metavar="USER_ID"
    )
    add_command("register", _register).add_argument("database")
    add_command("unused", _list_unused_folders)
    add_command("quarantine", _report_quarantine, display_args)
    add_command("dashboard", _dashboard, display_args)
    add_command("sql", _sql, display_args).add_argument("statement")

    commands.add_parser("queries", help=_list_queries.__doc__).set_defaults(
        command=_list_queries
    )
    query = commands.add_parser(
        "query", parents=[session_args, display_args], help=_query.__doc__
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument("--data", required=True, help="folder of the tables")
    query.add_argument(
        "--output", help="new folder for the whole result, instead of printing"
    )
    query.set_defaults(command=_query)
    return parser
