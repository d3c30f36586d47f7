"""CLI commands that run streaming jobs and map command-line options to job settings."""

from __future__ import annotations

import inspect
import pkgutil
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.templates import RollingFiles
from weirhouse.jobs import STREAM_JOBS
from weirhouse.plans.feeds.reading import LOG_FILES
from weirhouse.plans.feeds.shops import make_client_lookup
from weirhouse.plans.warehouse.layout import MODEL_PRODUCT, Warehouse
from weirhouse.sources.folders import Folder
from weirhouse.sources.log_files import tail_logs
from weirhouse.sources.schemas import Schema
from weirhouse.sources.tables import SCHEMAS
from weirhouse.sources.topics import KAFKA_SCHEME, open_topic
from weirhouse.streaming.accounts import ChangeLogJob, build_change_log_schema
from weirhouse.streaming.job import ClosingJob, StreamJob
from weirhouse.streaming.logs import NOT_AT_ALL, SHIPPED_LINE
from weirhouse.streaming.reading_chain import ReadingPipeline

TAIL_SCHEME = "tail:"
# Maps job settings to CLI options where their names differ.
OPTIONS = {
    "products": "warehouse",
    "keys": "key",
    "tables": "table",
    "remember_for": "remember-for",
    "files": "template",
}


def add_job_arguments(parser: ArgumentParser) -> None:
    """Add the CLI arguments for :func:`run_job`."""
    parser.add_argument("job", choices=STREAM_JOBS)
    parser.add_argument(
        "folder", help="where the job keeps its state and output; it resumes from there"
    )
    parser.add_argument(
        "inputs", nargs="+", help="Parquet folder, kafka://servers/topic or tail:folder"
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help="the most files, messages or bytes per batch and input",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running at an interval such as '30 seconds'"
    )
    mode_group.add_argument(
        "--finish", action="store_true", help="the input has ended: emit what is held"
    )

    job_group = parser.add_argument_group("settings that only some jobs take")
    job_group.add_argument(
        "--sink",
        help="a Parquet folder or kafka://servers/topic that the output is sent to",
    )
    job_group.add_argument(
        "--partitions",
        type=int,
        help="the number of partitions, if each has offsets of its own",
    )
    job_group.add_argument(
        "--lateness",
        type=_parse_minutes,
        metavar="MINUTES",
        help="how long a day stays open after its end",
    )
    job_group.add_argument(
        "--remember-for",
        help="how long a line may take to come again, such as '7 days'",
    )
    job_group.add_argument(
        "--table",
        action="append",
        type=_parse_table_spec,
        help="a table to replicate, as name=column:type,...",
    )
    job_group.add_argument(
        "--key",
        action="append",
        metavar="COLUMN",
        help="a key column of the replicated table",
    )
    job_group.add_argument(
        "--lookup",
        metavar="MODULE:FUNCTION",
        help="takes a shop id and returns a status and a body",
    )
    job_group.add_argument(
        "--warehouse", help="the warehouse whose products the job looks up"
    )
    _add_file_arguments(parser)


def add_chain_arguments(parser: ArgumentParser) -> None:
    """Add the CLI arguments for :func:`run_chain`."""
    parser.add_argument(
        "folder",
        help="where shipper and consumer keep their state; they resume from there",
    )
    parser.add_argument("logs", help="holds the growing files as <host>/<file>")
    parser.add_argument(
        "--topic", help="the Parquet folder or kafka://servers/topic between the two"
    )
    parser.add_argument(
        "--batch-size", type=int, help="the most bytes that are shipped in one batch"
    )
    _add_file_arguments(parser)


def run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job, indefinitely or until all available input is processed, and return its result."""
    job = _build_job(spark, args)
    streams = [
        _open_input_stream(job, index, location, args.batch_size)
        for index, location in enumerate(args.inputs)
    ]
    if _has_input_scheme(args, TAIL_SCHEME) and not args.every:
        with job.running(*streams) as drain:
            drain()
    else:
        job.start(*streams, every=args.every).awaitTermination()
    if args.finish and isinstance(job, ClosingJob):
        job.finish()
    return job.result()


def run_chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the reading-time pipeline on all available input and return its report."""
    topic = args.topic and open_topic(spark, args.topic, SHIPPED_LINE)
    state_dir = Folder(spark, args.folder)
    log_dir = Folder(spark, args.logs)
    return ReadingPipeline(
        state_dir, log_dir, _files(args), topic, args.batch_size
    ).run()


def _build_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_cls = STREAM_JOBS[args.job]
    if len(args.inputs) != len(job_cls.inputs):
        raise SystemExit(
            f"{args.job} takes one input for each of: {', '.join(job_cls.inputs)}"
        )
    _, *parameters = inspect.signature(job_cls).parameters.values()
    accepted = {parameter.name for parameter in parameters}
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    if _has_input_scheme(args, KAFKA_SCHEME):
        required |= accepted & {"partitions"}
    cli_settings = {
        "sink": args.sink and open_topic(spark, args.sink, {}),
        "partitions": args.partitions,
        "lateness": args.lateness,
        "remember_for": (
            NOT_AT_ALL if _has_input_scheme(args, TAIL_SCHEME) else args.remember_for
        ),
        "tables": args.table and dict(args.table),
        "keys": args.key,
        "lookup": args.lookup and make_client_lookup(pkgutil.resolve_name(args.lookup)),
        "files": None if _files(args) == LOG_FILES else _files(args),
    }
    if args.warehouse and "products" in accepted:
        cli_settings["products"] = Warehouse(Folder(spark, args.warehouse)).read(
            MODEL_PRODUCT
        )
    settings = {
        name: value for name, value in cli_settings.items() if value is not None
    }
    for verb, names in (
        ("needs", required - settings.keys()),
        ("does not take", settings.keys() - accepted),
    ):
        if names:
            raise SystemExit(
                f"{args.job} {verb} {', '.join(sorted(f'--{OPTIONS.get(name, name)}' for name in names))}"
            )
    return job_cls(Folder(spark, args.folder), **settings)


def _open_input_stream(
    job: StreamJob, index: int, location: str, batch_size: int | None
) -> DataFrame:
    if location.startswith(TAIL_SCHEME):
        return tail_logs(
            Folder(job.spark, location.removeprefix(TAIL_SCHEME)),
            job.folder / "journal",
            batch_size,
        )
    schema = (
        build_change_log_schema(job.tables)
        if isinstance(job, ChangeLogJob)
        else SCHEMAS[job.inputs[index]]
    )
    return open_topic(job.spark, location, schema, batch_size).stream()


def _has_input_scheme(args: Namespace, scheme: str) -> bool:
    return any(location.startswith(scheme) for location in args.inputs)


def _add_file_arguments(parser: ArgumentParser) -> None:
    file_group = parser.add_argument_group("the log files to ship")
    file_group.add_argument(
        "--template", default=LOG_FILES.template, help="their name, such as %(default)s"
    )
    file_group.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=LOG_FILES.start,
        help="the time of the first",
    )
    file_group.add_argument(
        "--end",
        type=datetime.fromisoformat,
        help="the time of the first that is left out",
    )
    file_group.add_argument(
        "--period",
        type=_parse_minutes,
        default=LOG_FILES.period,
        help="the minutes between two",
    )


def _files(args: Namespace) -> RollingFiles:
    return RollingFiles(args.template, args.start, args.end, args.period)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_table_spec(text: str) -> tuple[str, Schema]:
    table_name, _, column_specs = text.partition("=")
    columns = [
        column.rpartition(":")[::2]
        for column in re.split(r",(?![0-9 ]*\))", column_specs)
    ]
    if not all(column for column, _ in columns):
        raise ArgumentTypeError(f"expected name=column:type,..., got {text!r}")
    return table_name, dict(columns)
