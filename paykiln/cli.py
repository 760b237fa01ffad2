"""The command line: ``python -m paykiln <command>``. A refused build ends with exit code 1."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from paykiln.errors import GateError
from paykiln.jobs.schemas import SCHEMA, discover_export_schema
from paykiln.jobs.warehouse import TABLE, TableSummary, build_warehouse, summarize
from paykiln.layout import COVERAGE_BOUNDS, FULL_EXPORT_ROWS, KINDS
from paykiln.operators.gates import Expectation, verify_warehouse
from paykiln.plans import catalogue
from paykiln.session import get_or_create_session
from paykiln.sources.delivery_folders import ingest_deliveries
from paykiln.storage.store import Store


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(arguments)
    try:
        options.command(options)
    except (GateError, FileNotFoundError) as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paykiln", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True)

    def add(command: Callable[[argparse.Namespace], None]) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    build = add(_build)
    build.add_argument("folder", help="folder with the four CSV files")
    build.add_argument("target", help="root of the warehouse")
    _add_validation_options(build, required=False)
    for kind in KINDS:
        build.add_argument(
            f"--{kind}-schema",
            dest=kind,
            metavar="STORE",
            help="build under a discovered schema",
        )

    verify = add(_verify)
    verify.add_argument("target", help="root of the warehouse")
    _add_validation_options(verify, required=True)

    discover = add(_discover)
    discover.add_argument("folder", help="folder with the four CSV files")
    discover.add_argument("kind", choices=KINDS)
    discover.add_argument("target", help="root of the store for the schema")

    receive = add(_receive)
    receive.add_argument("root", help="folder with one numbered subfolder per delivery")
    receive.add_argument("data_dir", help="folder with the Parquet source tables")

    sql = add(_sql)
    sql.add_argument("target", help="root of a store")
    sql.add_argument(
        "statement", help="a query that names tables of the store, such as txn"
    )

    add(_unused).add_argument("target", help="root of a store")

    add(_list)

    run = add(_run)
    run.add_argument("query", choices=catalogue(), metavar="query")
    run.add_argument("data_dir", help="folder with the Parquet source tables")
    run.add_argument("--store", help="root of the store, for queries that keep one")
    run.add_argument(
        "--result", help="new Parquet folder to write the result to, not show it"
    )
    return parser


def _add_validation_options(parser: argparse.ArgumentParser, required: bool) -> None:
    rows = parser.add_mutually_exclusive_group(required=required)
    rows.add_argument(
        "--rows", nargs=2, type=int, metavar=("TRAIN", "TEST"), help="expected rows"
    )
    rows.add_argument(
        "--full-export",
        dest="rows",
        action="store_const",
        const=list(FULL_EXPORT_ROWS.values()),
        help="expect the full export's rows",
    )
    parser.add_argument(
        "--coverage",
        nargs=2,
        type=float,
        default=COVERAGE_BOUNDS,
        metavar=("LOW", "HIGH"),
        help="open interval for the identity coverage",
    )


def _create_session(options: argparse.Namespace) -> SparkSession:
    settings = (setting.partition("=") for setting in options.conf)
    return get_or_create_session(
        options.master, {name: value for name, _, value in settings}
    )


def _print_summary(summary: TableSummary) -> None:
    print(
        f"{summary.row_count:,} rows, {summary.column_count} columns, {summary.stored_gb:.3f} GB"
    )


def _build(options: argparse.Namespace) -> None:
    """build, verify and publish the warehouse; by default the files' own row counts are expected"""
    spark = _create_session(options)
    band = tuple(options.coverage)
    roots = {kind: root for kind in KINDS if (root := getattr(options, kind))}
    schemas = {
        kind: Store(spark, root).current().document(SCHEMA)
        for kind, root in roots.items()
    }
    outcome = build_warehouse(
        spark, options.folder, options.target, options.rows, band, schemas
    )
    _print_summary(outcome.summary)
    if not outcome.verified:
        raise GateError(outcome.refusal)


def _verify(options: argparse.Namespace) -> None:
    """check the published warehouse without changing it"""
    version = Store(_create_session(options), options.target).current()
    _print_summary(summarize(version))
    verify_warehouse(
        version.read(TABLE), Expectation(*options.rows, tuple(options.coverage))
    )


def _discover(options: argparse.Namespace) -> None:
    """derive the narrowest schema of one kind of file, store it and print it"""
    store = Store(_create_session(options), options.target)
    discover_export_schema(store.spark, options.folder, options.kind, store)
    print(json.dumps(store.current().document(SCHEMA), indent=1))


def _receive(options: argparse.Namespace) -> None:
    """add new folders of delivered CSV files to the two delivery tables"""
    ingest_deliveries(_create_session(options), options.root, options.data_dir)


def _sql(options: argparse.Namespace) -> None:
    """show the result of an SQL query over the published tables of a store"""
    spark = _create_session(options)
    Store(spark, options.target).current().create_views()
    spark.sql(options.statement).show()


def _unused(options: argparse.Namespace) -> None:
    """list the folders of a store that its latest version does not need"""
    for path in Store(_create_session(options), options.target).unused_folders():
        print(path)


def _list(options: argparse.Namespace) -> None:
    """list the ready-made queries"""
    for name, query in catalogue().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """run a ready-made query on a folder of source tables"""
    query = catalogue()[options.query]
    if options.store and "output" not in inspect.signature(query).parameters:
        sys.exit(f"{options.query} keeps no store")
    store = {"output": options.store} if options.store else {}
    result = query(_create_session(options), options.data_dir, **store)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()
