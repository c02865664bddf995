"""Command-line interface for loading listens, querying the warehouse and running jobs."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from playlog.analytics.questions import REPORT_DAY, build_warehouse_report
from playlog.crosscheck.raw_questions import build_file_report
from playlog.ingest import loader
from playlog.jobs import JOBS, Job
from playlog.maintenance.exports import json_file_to_csv
from playlog.quality.reconciliation import reconcile_folder
from playlog.schemas import LOAD_LOG
from playlog.session import build_session
from playlog.sources.warehouse import Warehouse
from playlog.streaming.intake import watch_folder

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or save the DataFrame it returns, if any."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.command == "run":
        try:
            args.options = _parse_job_options(JOBS[args.job], args.options)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playlog").setLevel(logging.INFO)
    spark_conf = dict(setting.partition("=")[::2] for setting in args.conf)
    result = args.run(
        SparkSession.getActiveSession() or build_session(args.master, spark_conf), args
    )
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.rows, truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load JSON or CSV listens into a warehouse, skipping files that are already loaded."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.continue_from:
        warehouse.adopt(args.continue_from)
    num_existing_entries = len(warehouse.entries)
    if args.csv:
        loader.load_csv(args.csv, warehouse, args.skip)
    elif args.json_file:
        loader.load_file(args.json_file, warehouse)
    else:
        loader.load_folder(
            args.json_dir, warehouse, recursive=not args.flat, skip=args.skip
        )
    return warehouse.written_by(
        LOAD_LOG, warehouse.entries[num_existing_entries:]
    ).orderBy("file_path")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Watch a folder recursively and load JSON files as they arrive."""
    watch_folder(args.folder, Warehouse(spark, args.warehouse), args.every, args.skip)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the listens missing from a warehouse for each file under a folder."""
    return reconcile_folder(spark, args.folder, args.warehouse).orderBy("file_path")


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the five standard queries against a warehouse."""
    return build_warehouse_report(spark, args.warehouse, args.day)


def _crosscheck(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the five standard queries directly against a JSON file."""
    return build_file_report(spark, args.json_file, args.day, args.skipped)


def _to_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the valid listens in a JSON file to a new folder of CSV files."""
    json_file_to_csv(spark, args.json_file, args.folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run inline SQL or a .sql file of semicolon-terminated statements against a warehouse."""
    Warehouse.existing(spark, args.warehouse).register_views()
    script = (
        Path(args.sql).read_text(encoding="utf-8")
        if args.sql.endswith(".sql")
        else args.sql
    )
    *leading_statements, final_statement = re.split(r";[ \t]*\n", script.strip())
    for statement in leading_statements:
        spark.sql(statement).show(args.rows, truncate=False)
    return spark.sql(final_statement)


def _tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the files written by incremental loads and list the folders no longer in use."""
    warehouse = Warehouse.existing(spark, args.warehouse)
    loader.load_files([], warehouse)
    warehouse.consolidate()
    for folder in warehouse.unused_folders():
        print(folder)


def _folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's current data folders so that external tools can read it."""
    for folder in Warehouse.existing(spark, args.location).folders(args.table):
        print(folder)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job on a warehouse or on a folder of Parquet tables."""
    return JOBS[args.job](spark, args.location, **args.options)


def _parse_job_options(job: Job, options: Sequence[str]) -> dict[str, object]:
    _, _, *parameters = inspect.signature(job).parameters.values()
    converters = {
        param.name: _CONVERTERS.get(param.annotation, str) for param in parameters
    }
    values = {}
    for name, _, raw_value in (option.partition("=") for option in options):
        if name not in converters:
            raise ValueError(
                f"{job.__name__} takes {', '.join(converters) or 'no options'}"
            )
        values[name] = converters[name](raw_value)
    return values


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playlog", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, NAME=VALUE"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    load_parser = add_command("load", _load, "warehouse")
    source_group = load_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--json-file", help="one newline-delimited JSON file")
    source_group.add_argument(
        "--json-dir", help="a folder whose .json files are loaded in path order"
    )
    source_group.add_argument(
        "--csv", help="a CSV file of flat listens, or a folder of them"
    )
    load_parser.add_argument(
        "--flat", action="store_true", help="leave out the subfolders of --json-dir"
    )
    load_parser.add_argument(
        "--continue-from", metavar="FOLDER", help="Parquet tables to start from"
    )

    watch_parser = add_command("watch", _watch, "warehouse", "folder")
    watch_parser.add_argument(
        "--every", help='keep running, at an interval such as "1 minute"'
    )
    for subparser in (load_parser, watch_parser):
        subparser.add_argument(
            "--skip", action="append", default=[], help="a subfolder name to omit"
        )
    add_command("reconcile", _reconcile, "warehouse", "folder")

    crosscheck_parser = add_command("crosscheck", _crosscheck, "json_file")
    crosscheck_parser.add_argument(
        "--skipped", metavar="FOLDER", help="where to list the skipped lines"
    )
    for report_parser in (
        add_command("report", _report, "warehouse"),
        crosscheck_parser,
    ):
        report_parser.add_argument("--day", type=date.fromisoformat, default=REPORT_DAY)

    add_command("to-csv", _to_csv, "json_file", "folder")
    add_command("sql", _sql, "warehouse", "sql")
    add_command("tidy", _tidy, "warehouse")
    add_command("folders", _folders, "location", "table")

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("location")
    run_parser.add_argument("options", nargs="*", metavar="name=value")
    subparsers.add_parser("jobs", help="List the jobs that `run` knows.")
    return parser
