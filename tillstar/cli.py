"""Load a retail lake, query it with SQL, or run a built-in query."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tillstar.functions.registry import register_functions
from tillstar.plans import lakehouse
from tillstar.plans.lakehouse import Stage
from tillstar.plans.tables import DATASETS, RetailLake
from tillstar.queries import get_all_queries
from tillstar.session import build_session
from tillstar.sources.datasets import parse_datasets


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> ArgumentParser:
    lake_parser = ArgumentParser(add_help=False)
    lake_parser.add_argument(
        "root", help="the lake's folder; files arrive under ROOT/source/DATASET"
    )
    lake_parser.add_argument(
        "--name", default="lake", help="the prefix of the lake's catalog schemas"
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--preview", type=int, default=10, help="or else show this many rows"
    )

    parser = ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run", parents=[lake_parser], help="take new files through to the fact"
    )
    dataset_group = run_parser.add_mutually_exclusive_group()
    dataset_group.add_argument(
        "--datasets", nargs="+", default=DATASETS, help="feeds of Parquet files"
    )
    dataset_group.add_argument(
        "--config", type=Path, help="a TOML file with the settings of each dataset"
    )
    run_parser.add_argument(
        "--stages", nargs="+", type=Stage, choices=list(Stage), default=list(Stage)
    )
    run_parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        help="the audit date, as ISO text; by default now",
    )
    run_parser.set_defaults(command=_run)

    sql_parser = subparsers.add_parser(
        "sql", parents=[lake_parser, output_parser], help="ask a lake's tables in SQL"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_run_sql)

    compact_parser = subparsers.add_parser(
        "fold", parents=[lake_parser], help="rewrite gold without superseded rows"
    )
    compact_parser.set_defaults(command=_compact_lake)

    unused_parser = subparsers.add_parser(
        "unused", parents=[lake_parser], help="list folders that may be purged"
    )
    unused_parser.add_argument(
        "--keep", type=int, default=2, help="versions of each table to spare"
    )
    unused_parser.set_defaults(command=_list_unused_folders)

    query_parser = subparsers.add_parser(
        "query", parents=[output_parser], help="run a query on archived feeds"
    )
    query_parser.add_argument("query", choices=get_all_queries(), metavar="query")
    query_parser.add_argument(
        "archive", help="the folder with one Parquet table per feed"
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run(options: Namespace) -> None:
    lake = RetailLake(build_session(), options.root, options.name)
    datasets = (
        parse_datasets(options.config.read_text())
        if options.config
        else options.datasets
    )
    lakehouse.run_lakehouse(lake, datasets, options.run_time, options.stages)
    for metric, value in lakehouse.collect_lake_metrics(lake)._asdict().items():
        print(f"{metric}: {value}")


def _run_sql(options: Namespace) -> None:
    lake = RetailLake(build_session(), options.root, options.name)
    lakehouse.register_lake(lake)
    register_functions(lake.spark, lake.fact_orders.name)
    _write_or_show(lake.spark.sql(options.statement), options)


def _compact_lake(options: Namespace) -> None:
    lakehouse.compact_lake(RetailLake(build_session(), options.root, options.name))


def _list_unused_folders(options: Namespace) -> None:
    lake = RetailLake(build_session(), options.root, options.name)
    for folder in lakehouse.unused_folders(lake, options.keep):
        print(folder)


def _run_query(options: Namespace) -> None:
    _write_or_show(
        get_all_queries()[options.query](build_session(), options.archive), options
    )


def _list_queries(options: Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.printSchema()
        df.show(options.preview, truncate=False)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
