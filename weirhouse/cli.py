"""Command-line interface. Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weirhouse import stream_commands
from weirhouse.jobs import JOBS
from weirhouse.plans.feeds.installs import DEFAULT_FEED
from weirhouse.plans.feeds.packed import decode_files
from weirhouse.plans.full_run import (
    PUBLISHED,
    TABLES,
    add_new_orders,
    row_counts,
    run_warehouse,
)
from weirhouse.plans.incremental_run import run_incremental
from weirhouse.plans.purchases.history import stored_items
from weirhouse.plans.repurchase.features import ORDER_INPUTS
from weirhouse.plans.repurchase.models import MLOUT_SCORES, retrain, score_users
from weirhouse.plans.warehouse.derived import derive_table
from weirhouse.plans.warehouse.inspection import run_sql
from weirhouse.plans.warehouse.layout import Warehouse
from weirhouse.plans.warehouse.model import publish
from weirhouse.plans.warehouse.raw import partition_export, partition_files
from weirhouse.session import build_session
from weirhouse.sources.bucket import list_bucket
from weirhouse.sources.folders import Folder
from weirhouse.sources.tables import STAGED_TABLES

PUBLISHABLE_TABLES = {table.name.removeprefix("ods."): table for table in PUBLISHED}
WAREHOUSE_TABLES = {table.name: table for table in TABLES}


def _handle_run(spark: SparkSession, args: Namespace) -> DataFrame:
    return JOBS[args.job](spark, args.data_dir)


def _handle_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    return run_sql(spark, args.data_dir, args.text)


def _handle_warehouse(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(Folder(spark, args.warehouse))
    run_warehouse(Folder(spark, args.exports), warehouse, args.run_id)
    return row_counts(warehouse)


def _handle_new_orders(spark: SparkSession, args: Namespace) -> None:
    add_new_orders(
        Folder(spark, args.exports), Warehouse(Folder(spark, args.warehouse))
    )


def _handle_increment(spark: SparkSession, args: Namespace) -> None:
    run_incremental(
        Folder(spark, args.exports), Warehouse(Folder(spark, args.warehouse))
    )


def _handle_publish(spark: SparkSession, args: Namespace) -> None:
    publish(Warehouse(Folder(spark, args.warehouse)), PUBLISHABLE_TABLES[args.table])


def _handle_partition(spark: SparkSession, args: Namespace) -> None:
    partition_export(
        Folder(spark, args.exports), args.table, args.levels, Folder(spark, args.target)
    )


def _handle_partition_files(spark: SparkSession, args: Namespace) -> None:
    partition_files(
        list_bucket(Folder(spark, args.source)),
        args.encoding,
        args.levels,
        Folder(spark, args.target),
    )


def _handle_installs(spark: SparkSession, args: Namespace) -> None:
    files = list_bucket(Folder(spark, args.bucket))
    for chunk in DEFAULT_FEED.ingest(files, Folder(spark, args.target)):
        print(f"fetched {chunk.start} to {chunk.end}")


def _handle_decode(spark: SparkSession, args: Namespace) -> DataFrame:
    return decode_files(spark, args.path)


def _handle_derive(spark: SparkSession, args: Namespace) -> None:
    source_df = Warehouse(Folder(spark, args.warehouse))[
        WAREHOUSE_TABLES[args.table]
    ].required()
    derive_table(
        source_df,
        Folder(spark, args.target),
        dict(args.expressions),
        dict(args.type),
        args.hide,
    )


def _handle_train(spark: SparkSession, args: Namespace) -> None:
    retrain(Warehouse(Folder(spark, args.warehouse)))


def _handle_score(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = Warehouse(Folder(spark, args.warehouse))
    score_users(warehouse, stored_items(warehouse, ORDER_INPUTS))
    return warehouse[MLOUT_SCORES].read()


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected name=value, got {text!r}")
    return name.strip(), value


def _parse_partition_level(text: str) -> tuple[str, int]:
    name, position = _parse_assignment(text)
    return name, int(position)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="weirhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs that 'run' takes")

    def add_command(
        name: str, handler, summary: str, *positionals: str, has_output: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for arg_name in positionals:
            subparser.add_argument(arg_name)
        if has_output:
            subparser.add_argument(
                "--output", help="write the whole result as Parquet to this new folder"
            )
        return subparser

    run_cmd = add_command(
        "run", _handle_run, "run a job over archived source tables", has_output=True
    )
    run_cmd.add_argument("job", choices=JOBS, metavar="job")
    run_cmd.add_argument("data_dir")
    add_command(
        "sql",
        _handle_sql,
        "run SQL text over the staged tables",
        "data_dir",
        "text",
        has_output=True,
    )
    warehouse_cmd = add_command(
        "warehouse",
        _handle_warehouse,
        "build every table",
        "exports",
        "warehouse",
        has_output=True,
    )
    warehouse_cmd.add_argument(
        "--run-id", default="initial", help="the same id resumes, a new one reruns"
    )
    add_command(
        "increment",
        _handle_increment,
        "carry new deliveries through ods, model and agg",
        "exports",
        "warehouse",
    )
    add_command(
        "new-orders",
        _handle_new_orders,
        "add newly arrived order lines",
        "exports",
        "warehouse",
    )
    publish_cmd = add_command(
        "publish", _handle_publish, "copy one ods table to the model layer", "warehouse"
    )
    publish_cmd.add_argument("table", choices=PUBLISHABLE_TABLES)
    partition_cmd = add_command(
        "partition",
        _handle_partition,
        "split a raw export into folders",
        "exports",
        "target",
    )
    partition_cmd.add_argument("table", choices=STAGED_TABLES)
    partition_cmd.add_argument(
        "levels", nargs="+", type=_parse_partition_level, metavar="name=position"
    )
    partition_files_cmd = add_command(
        "partition-files",
        _handle_partition_files,
        "split any CSV files into folders",
        "source",
        "target",
    )
    partition_files_cmd.add_argument(
        "levels", nargs="+", type=_parse_partition_level, metavar="name=position"
    )
    partition_files_cmd.add_argument("--encoding", default="utf-8")
    add_command(
        "installs",
        _handle_installs,
        "export new install reports from a bucket",
        "bucket",
        "target",
    )
    add_command(
        "decode",
        _handle_decode,
        "decode files of packed log records",
        "path",
        has_output=True,
    )

    derive_cmd = add_command(
        "derive",
        _handle_derive,
        "write a table with derived columns",
        "warehouse",
        "target",
    )
    derive_cmd.add_argument("table", choices=WAREHOUSE_TABLES, metavar="table")
    derive_cmd.add_argument(
        "expressions", nargs="+", type=_parse_assignment, metavar="name=expression"
    )
    derive_cmd.add_argument(
        "--type",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="column=type",
    )
    derive_cmd.add_argument("--hide", action="append", default=[], metavar="column")

    add_command(
        "train",
        _handle_train,
        "fit and store a forest from the stored samples",
        "warehouse",
    )
    add_command(
        "score",
        _handle_score,
        "rank all users with the stored forest",
        "warehouse",
        has_output=True,
    )

    stream_cmd = add_command(
        "stream",
        stream_commands.run_job,
        "run a stream job on live inputs",
        has_output=True,
    )
    stream_commands.add_job_arguments(stream_cmd)
    chain_cmd = add_command(
        "reading-chain",
        stream_commands.run_chain,
        "ship and total growing reading logs",
        has_output=True,
    )
    stream_commands.add_chain_arguments(chain_cmd)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to ``sys.argv[1:]``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {job.__doc__.splitlines()[0]}")
        return
    result_df = args.action(build_session(f"weirhouse {args.command}"), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)
