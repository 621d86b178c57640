"""The command line: run a job on a lake, or a query on a lake or a snapshot."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from arbolake import commands
from arbolake.functions.periods import utc_now
from arbolake.run import DEFAULT_STATE
from arbolake.schema import DISEASES
from arbolake.session import build_session
from arbolake.sources.scratch import tidy_scratch
from arbolake.sources.service import HttpService


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single command and clean up its intermediate tables."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    if args.database:
        commands.require_persistent_catalog(spark)
    with tidy_scratch(spark):
        args.command(spark, args)
        if args.database and args.command is not commands.publish:
            commands.publish(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arbolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, arg_groups in [
        (commands.refresh, [_lake, _scope, _state, _sheet, _service, _selection]),
        (
            commands.refresh_named,
            [_lake, _scope, _state, _sheet, _service, _named_tables],
        ),
        (commands.load_municipalities, [_lake, _sheet]),
        (commands.collect, [_lake, _scope, _state, _service]),
        (commands.retry, [_lake, _service]),
        (commands.refetch, [_lake, _service]),
        (commands.fetch, [_lake, _scope, _state, _service]),
        (commands.land, [_lake]),
        (commands.import_raw, [_lake, _raw_folder]),
        (commands.import_table, [_lake, _catalog_table]),
        (commands.ingest, [_lake, _scope, _raw_source]),
        (commands.dry_run, [_lake, _scope]),
        (commands.backfill, [_lake]),
        (commands.repair, [_lake]),
        (commands.compact, [_lake]),
        (commands.consolidate, [_lake]),
        (commands.restore_checkpoints, [_lake, _moment]),
        (commands.expire, [_lake]),
        (commands.publish, [partial(_lake, needs_database=True)]),
        (commands.stream, [_lake, _stream]),
        (commands.query, [_query]),
    ]:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command, state=DEFAULT_STATE, database=None)
        for add_args in arg_groups:
            add_args(subparser)
    return parser


def _lake(parser: argparse.ArgumentParser, needs_database: bool = False) -> None:
    parser.add_argument("--lake", required=True, help="root folder of the tables")
    parser.add_argument(
        "--run-time", type=_utc_time, default=utc_now(), help="UTC; default: now"
    )
    parser.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FOLDER"),
        help="where a table lies instead of under the root; may be repeated",
    )
    parser.add_argument(
        "--database",
        required=needs_database,
        help="catalog database for views of the tables",
    )


def _scope(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--diseases", nargs="+", default=DISEASES, metavar="DISEASE")
    parser.add_argument(
        "--week-rule",
        choices=commands.WEEK_RULES,
        default="last-complete",
        help="how the last week follows from the date; they differ only at the turn of the year",
    )


def _state(parser: argparse.ArgumentParser) -> None:
    state_group = parser.add_mutually_exclusive_group()
    state_group.add_argument(
        "--state", type=int, help="code of the state; default: %(default)s"
    )
    state_group.add_argument(
        "--all-states",
        dest="state",
        action="store_const",
        const=None,
        help="collect every state",
    )


def _sheet(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sheet", required=True, help="the register as CSV or as .parquet"
    )
    parser.add_argument(
        "--separator", default=",", help="between the cells of a CSV sheet"
    )


def _service(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--service-url", help="address of the extract service")
    source_group.add_argument(
        "--responses", help="a Parquet response log to replay instead"
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=HttpService.connections,
        help="how many requests may be under way at once; default: %(default)s",
    )


def _selection(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files",
        choices=commands.FILE_SELECTIONS,
        default="due",
        help="ingest the raw files that are due by checkpoint, or all that have unmerged lines",
    )


def _raw_source(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    _selection(source_group)
    source_group.add_argument(
        "--raw-folder", help="read the due files from a folder of CSV files"
    )


def _raw_folder(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--folder", required=True, help="root folder of the CSV files")


def _moment(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--to", required=True, type=_utc_time, help="the moment to go back to"
    )


def _named_tables(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--table",
        nargs=3,
        action="append",
        required=True,
        metavar=("ROLE", "NAME", "FOLDER"),
        help="once for each role: municipalities, checkpoints and every disease",
    )


def _catalog_table(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="name of the table in the catalog")
    parser.add_argument(
        "--into",
        required=True,
        choices=[
            "municipalities",
            "checkpoints",
            "raw_lines",
            "bronze_rows",
            "staged_rows",
        ],
    )


def _stream(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=commands.STREAMS)
    parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    parser.add_argument(
        "--follow", action="store_true", help="keep waiting for further files"
    )


def _query(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=commands.QUERIES, metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--snapshot",
        "--lake",
        required=True,
        help="a lake, or a folder of <table>.parquet inputs",
    )
    parser.add_argument("--run-time", type=_utc_time, help="UTC; default: now")
    parser.add_argument(
        "--output", help="new folder for the whole result; default: show 20 rows"
    )


def _utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
