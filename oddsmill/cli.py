"""Run the warehouse's jobs and queries from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oddsmill import catalog, tables
from oddsmill.gold import publish, questions, views
from oddsmill.ingest import id_list
from oddsmill.monitoring import ledger
from oddsmill.plans import adoption, jobs, retirement
from oddsmill.quality.gate import QualityError
from oddsmill.session import build_session
from oddsmill.sources.folders import read_landing, get_table_path
from oddsmill.sources.warehouse import Warehouse
from oddsmill.streaming import end_to_end, gold
from oddsmill.streaming.feed import Feed

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 100


def plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Batch the event ids from CSV files into requests for a fetcher."""
    return id_list.requests(id_list.read_id_files(spark, args.ids))


def start(spark: SparkSession, args: Namespace) -> None:
    """Print the run id for the next fetch, resuming the unfinished run or opening a new one."""
    print(ledger.open_or_resume_run(_open_warehouse(spark, args)).run_id)


def adopt(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a data directory's ledger, bronze and silver tables, validating their constraints."""
    return adoption.adopt(_open_warehouse(spark, args), args.data)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the batch pipeline end to end for runs that have new responses."""
    responses = read_landing(spark, args.landing, args.format)
    return jobs.run(
        _open_warehouse(spark, args), responses, args.strict, reload=args.reload
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Resume only the latest unfinished run."""
    responses = read_landing(spark, args.landing, args.format)
    print(
        jobs.resume(_open_warehouse(spark, args), responses, args.strict)
        or "nothing to do"
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming pipeline end to end on files that landed since the last invocation."""
    stream_options = dict(interval=args.every, more_to_come=args.ongoing)
    source = Feed(
        spark,
        args.landing,
        f"{args.warehouse}/_progress",
        file_format=args.format,
        **stream_options,
    )
    end_to_end.run(_open_warehouse(spark, args), source, args.strict)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update silver and gold from new files in a data directory's bronze tables."""
    bronze_paths = {
        table: get_table_path(args.data, table) for table in tables.RAW_TABLES
    }
    source = Feed(
        spark, bronze_paths, f"{args.warehouse}/_bronze_progress", interval=args.every
    )
    gold.keep_fresh(_open_warehouse(spark, args), source)


def retire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete events from silver and gold that are no longer listed in the CSV files."""
    requested_ids = id_list.read_id_files(spark, args.ids)
    return retirement.retire_events(_open_warehouse(spark, args), requested_ids)


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Fully rebuild silver and gold from bronze."""
    jobs.refresh_silver_and_gold(
        _open_warehouse(spark, args), args.strict, from_scratch=True
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Validate silver and publish both marts, without ingesting new data."""
    publish.refresh(_open_warehouse(spark, args))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all patches into their base tables to speed up full table scans."""
    warehouse = _open_warehouse(spark, args)
    with warehouse.transaction() as txn:
        for table in (*tables.SILVER_TABLES, *tables.MARTS):
            txn.compact(table)
    views.register_views(warehouse)


def unused(spark: SparkSession, args: Namespace) -> None:
    """Print the directories referenced only by older versions of the warehouse."""
    for directory in _open_warehouse(spark, args).unused_folders():
        print(directory)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer the four business questions from the published marts."""
    return questions.report(
        *map(_open_warehouse(spark, args).current().read, tables.MARTS)
    )


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer one business question from the published marts, with all result columns."""
    query_fn, mart = questions.QUESTIONS[args.question]
    return query_fn(_open_warehouse(spark, args).read(mart))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL statement over the warehouse's tables."""
    _open_warehouse(spark, args).register_views(tables.WAREHOUSE_TABLES)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query; use `list` to see the available names."""
    query_kwargs = dict(warehouse_dir=args.into) if args.into else {}
    return catalog.queries()[args.name](spark, args.data, **query_kwargs)


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


_ARGUMENTS = {
    "name": dict(choices=catalog.queries(), metavar="NAME", help="the query"),
    "question": dict(choices=questions.QUESTIONS),
    "statement": dict(help="the SQL text"),
    "--warehouse": dict(required=True, help="the warehouse's root folder"),
    "--database": dict(
        help="where SQL readers find the marts; by default the folder's name"
    ),
    "--every": dict(
        help="stay up and start a batch at this interval, such as '15 minutes'"
    ),
    "--landing": dict(required=True, help="the folder in which responses land"),
    "--format": dict(
        default="parquet", choices=("parquet", "json"), help="of the landed files"
    ),
    "--data": dict(required=True, help="a folder of <table>.parquet files or folders"),
    "--into": dict(
        help="the warehouse to publish in, for a batch query that writes tables"
    ),
    "--ids": dict(required=True, help="a CSV file, or a folder of them"),
    "--strict": dict(
        action="store_true", help="refuse runs with bad values or repeated keys"
    ),
    "--ongoing": dict(
        action="store_true", help="the fetch goes on; leave its runs open"
    ),
    "--reload": dict(
        action="store_true", help="load runs without new responses again too"
    ),
    "--out": dict(
        help=f"write Parquet to this new folder instead of showing {MAX_DISPLAY_ROWS} rows"
    ),
}

_COMMANDS = {
    plan: "--ids --out",
    start: "--warehouse",
    adopt: "--warehouse --data --out",
    run: "--warehouse --landing --format --strict --reload --out",
    resume: "--warehouse --landing --format --strict",
    stream: "--warehouse --landing --format --strict --ongoing --every",
    follow: "--warehouse --data --every",
    retire: "--warehouse --ids --out",
    rebuild: "--warehouse --strict",
    refresh: "--warehouse",
    compact: "--warehouse",
    unused: "--warehouse",
    report: "--warehouse --out",
    ask: "question --warehouse --out",
    sql: "statement --warehouse --out",
    query: "name --data --into --out",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="oddsmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )
    for command, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name in arg_names.replace("--warehouse", "--warehouse --database").split():
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 1 if a data quality check failed."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query_fn in catalog.queries().items():
            print(f"{name:32}{query_fn.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except QualityError as error:
        log.error("%s", error)
        return 1
    if result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=70)
    return 0
