"""Command-line interface: one subcommand per job, `serve` and `watch` for the streaming services, and `compact`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from docgrid.jobs import Job, discover_jobs
from docgrid.operators.sections import SectionMarkers
from docgrid.session import build_session
from docgrid.sinks.table import Table
from docgrid.sinks.warehouse import Warehouse
from docgrid.sources.feeds import BATCH_LIMIT, Feed
from docgrid.sources.folder import DropFolder
from docgrid.sources.tables import Inputs
from docgrid.storage import temporary_scratch
from docgrid.streaming.folder import start_folder_watch
from docgrid.streaming.runner import POLL_SECONDS, await_queries
from docgrid.streaming.service import ExtractionConfig, start_service

# The job parameters that can be set from the command line.
_OPTIONS = {
    "output": {
        "help": "warehouse folder; without it the run is a trial and keeps nothing"
    },
    "run_date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "insertion date (default: today)",
    },
    "folder": {"help": "folder of PDF files to read instead of the table pdf_files"},
    "rule": {"help": "key of the rule for all files (default: padrao)"},
    "decoder": {
        "type": pkgutil.resolve_name,
        "metavar": "MODULE:FUNCTION",
        "help": "reads PDFs of any make",
    },
    "lattice": {
        "action": "store_true",
        "help": "also extract the regions whose tables are drawn with lines",
    },
    "markers": {
        "nargs": 2,
        "metavar": ("START", "END"),
        "help": "texts that open and close a section",
    },
    "statement": {"help": "SQL over stored_trades and stored_summaries"},
    "values": {
        "nargs": "*",
        "metavar": "NAME=VALUE",
        "help": "values for the statement's :names",
    },
    "old_strip": {"help": "the strip_text to correct"},
    "new_strip": {"help": "the characters to strip instead"},
    "min_share": {"type": float, "help": "least share of pages that an anchor is on"},
    "max_clusters": {"type": int, "help": "greatest number of layouts to tell apart"},
}


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in _OPTIONS and value is not None
    }
    if "markers" in options:
        options["markers"] = SectionMarkers(*options["markers"])
    if "values" in options:
        options["values"] = dict(pair.split("=", 1) for pair in options["values"])
    with temporary_scratch(spark):
        result_df = arguments.job(spark, arguments.input, **options)
        if arguments.save:
            result_df.write.parquet(arguments.save)
        else:
            result_df.show()


def _build_extraction(
    spark: SparkSession, arguments: argparse.Namespace
) -> ExtractionConfig:
    options = {
        name: getattr(arguments, name)
        for name in ("run_date", "rules_table", "lattice", "wide", "decoder")
    }
    return ExtractionConfig(Inputs(spark, arguments.input), **options)


def _build_drop_folder(
    spark: SparkSession, path: str, arguments: argparse.Namespace
) -> DropFolder:
    file_rules_df = (
        spark.read.parquet(arguments.file_rules) if arguments.file_rules else None
    )
    return DropFolder(spark, path, arguments.rule, file_rules_df)


def _serve(spark: SparkSession, arguments: argparse.Namespace) -> None:
    if not arguments.bucket and (
        arguments.rule or arguments.file_rules or arguments.decoder
    ):
        raise SystemExit(
            "--rule, --file-rules and --decoder apply to raw files; name their folder with --bucket"
        )
    feed = Feed(spark, "queue_messages", arguments.source, arguments.batch_limit)
    bucket = (
        _build_drop_folder(spark, arguments.bucket, arguments)
        if arguments.bucket
        else None
    )
    extraction = _build_extraction(spark, arguments)
    warehouse = Warehouse(spark, arguments.output)
    if arguments.retry_quarantine:
        with temporary_scratch(spark):
            extraction.ingestion(warehouse, bucket).retry_quarantine()
    await_queries(
        start_service(
            feed,
            extraction,
            warehouse,
            bucket=bucket,
            poll_seconds=arguments.poll_seconds,
        )
    )


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    folder = _build_drop_folder(spark, arguments.source, arguments)
    warehouse = Warehouse(spark, arguments.output)
    options = {
        name: getattr(arguments, name) for name in ("batch_limit", "poll_seconds")
    }
    await_queries(
        *start_folder_watch(
            folder, _build_extraction(spark, arguments), warehouse, **options
        )
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for path in arguments.tables:
        Table.open(spark, path.rstrip("/")).compact()


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    for name in inspect.signature(job).parameters:
        if name in _OPTIONS:
            subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    subparser.set_defaults(run=_run_job, job=job)


def _add_service_options(subparser: argparse.ArgumentParser, source_help: str) -> None:
    subparser.add_argument("source", help=source_help)
    subparser.add_argument(
        "--output",
        required=True,
        help="warehouse folder, which also keeps the progress",
    )
    subparser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="insertion date (default: the day of each batch)",
    )
    for name in ("rule", "decoder", "lattice"):
        subparser.add_argument(f"--{name}", **_OPTIONS[name])
    subparser.add_argument(
        "--file-rules",
        help="Parquet table (file_name, rule_key) of files with a rule of their own",
    )
    subparser.add_argument(
        "--rules-table",
        choices=("extraction_rules", "ruled_rules"),
        default="extraction_rules",
    )
    subparser.add_argument(
        "--wide", action="store_true", help="store one column per heading, under wide/"
    )
    subparser.add_argument(
        "--batch-limit", type=int, default=BATCH_LIMIT, help="most files in one batch"
    )
    subparser.add_argument("--poll-seconds", type=int, default=POLL_SECONDS)
    subparser.add_argument(
        "--drain",
        dest="poll_seconds",
        action="store_const",
        help="take what is there, then stop",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="docgrid", description="Turn PDF brokerage notes into tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        return subparser

    serve = add_command("serve", "Ingest deliveries continuously as they arrive.")
    _add_service_options(serve, "folder into which deliveries arrive as Parquet files")
    serve.add_argument(
        "--bucket",
        help="folder that holds the announced files, instead of the decoded tables",
    )
    serve.add_argument(
        "--retry-quarantine",
        action="store_true",
        help="first try the quarantined deliveries again",
    )
    serve.set_defaults(run=_serve)
    watch = add_command(
        "watch",
        "Extract the files of a drop folder continuously and archive those that succeed.",
    )
    _add_service_options(watch, "the drop folder")
    watch.set_defaults(run=_watch)
    compact = subparsers.add_parser(
        "compact",
        help="Fold each table's revisions into one, while nothing writes to it.",
    )
    compact.add_argument("tables", nargs="+", metavar="TABLE_FOLDER")
    compact.set_defaults(run=_compact)
    for name, job in discover_jobs().items():
        _add_job_options(add_command(name, inspect.getdoc(job)), job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("docgrid").setLevel(logging.INFO)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
