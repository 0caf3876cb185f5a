"""Command-line interface. Run with ``python -m releasedesk <command>`` or through ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from releasedesk.plans.catch_up import run_catch_up
from releasedesk.plans.daily_run import run_daily, format_summary_lines
from releasedesk.plans.gallery import outbox
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.crime import CrimePublisher
from releasedesk.plans.release_run import RunResult, run_publishers
from releasedesk.queries.index import discover_queries
from releasedesk.session import build_session
from releasedesk.sources.catalogs import open_landing
from releasedesk.sources.landing import Landing
from releasedesk.storage.folder import Folder
from releasedesk.streaming.fuel_upsert import FuelUpsert
from releasedesk.streaming.publish_once import PublishOnce
from releasedesk.streaming.release_readiness import ReleaseReadiness
from releasedesk.streaming.series_totals import FlowMonthTotals, SeriesHeadlines

_STREAMS = {
    "publish-once": PublishOnce,
    "fuel-upsert": FuelUpsert,
    "series-headlines": SeriesHeadlines,
    "flow-month-totals": FlowMonthTotals,
    "release-readiness": ReleaseReadiness,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any publisher failed."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("releasedesk").setLevel(logging.INFO)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    return arguments.action(build_session(arguments.local_cores), arguments)


def _run_daily_command(spark: SparkSession, arguments: Namespace) -> int:
    result = run_daily(
        spark,
        arguments.input,
        arguments.output,
        arguments.day,
        catalog_dir=arguments.catalogs,
    )
    return _finish_run(spark, result, arguments)


def _run_catch_up_command(spark: SparkSession, arguments: Namespace) -> int:
    landing = open_landing(spark, arguments.input, arguments.catalogs)
    _, result = run_catch_up(
        landing, OutputStore(Folder(spark, arguments.output)), arguments.day
    )
    return _finish_run(spark, result, arguments)


def _run_crime_command(spark: SparkSession, arguments: Namespace) -> int:
    publisher = CrimePublisher(Landing(spark, arguments.input), arguments.day)
    return _finish_run(
        spark,
        run_publishers([publisher], OutputStore(Folder(spark, arguments.output))),
        arguments,
    )


def _finish_run(spark: SparkSession, result: RunResult, arguments: Namespace) -> int:
    if arguments.images:
        outbox(OutputStore(Folder(spark, arguments.output)), arguments.day)
    for line in format_summary_lines(spark, result):
        print(line)
    return 1 if result.failures else 0


def _run_query_command(spark: SparkSession, arguments: Namespace) -> int:
    query = discover_queries()[arguments.name]
    options = {
        "run_day": arguments.day,
        "output_dir": arguments.output,
        "statement": arguments.sql,
    }
    params = inspect.signature(query).parameters
    df = query(
        spark,
        arguments.input,
        **{name: value for name, value in options.items() if value and name in params},
    )
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(truncate=40)
    return 0


def _stream(spark: SparkSession, arguments: Namespace) -> int:
    landing = open_landing(spark, arguments.input, arguments.catalogs)
    job = _STREAMS[arguments.name](landing, Folder(spark, arguments.output))
    if arguments.backfill:
        job.backfill(arguments.inbox)
    job.start(arguments.inbox, arguments.interval).awaitTermination()
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="releasedesk",
        description="Publish economic indicators from landed tables.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the queries and say what each returns")

    def add_command(
        name: str, action: object, summary: str, needs_output: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--input", required=True, help="folder of the landed tables"
        )
        subparser.add_argument(
            "--output",
            required=needs_output,
            help="folder of the tables that are kept between runs",
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this machine instead of a cluster"
        )
        return subparser

    daily = add_command(
        "daily", _run_daily_command, "publish what the five daily publishers have due"
    )
    catch_up = add_command(
        "catch-up",
        _run_catch_up_command,
        "publish late the releases that were missed on their day",
    )
    crime = add_command(
        "crime",
        _run_crime_command,
        "publish the robbery reports that this month still lacks",
    )
    query = add_command(
        "query",
        _run_query_command,
        "run one query and show or save its rows",
        needs_output=False,
    )
    stream = add_command("stream", _stream, "keep a table current while files arrive")

    for subparser in (daily, catch_up, crime, query):
        subparser.add_argument(
            "--day",
            type=date.fromisoformat,
            default=date.today(),
            help="run day; default: today",
        )
    for subparser in (daily, catch_up, stream):
        subparser.add_argument(
            "--catalogs",
            help="folder of the hand-kept catalog files, to use instead of landed ones",
        )
    for subparser in (daily, catch_up, crime):
        subparser.add_argument(
            "--images", action="store_true", help="also draw the day's charts"
        )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--sql", help="the statement for fuel_history_user_sql")
    query.add_argument("--save", help="write the rows as Parquet to this new folder")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the Parquet files arrive"
    )
    stream.add_argument(
        "--interval",
        help="like '1 minute'; without it the stream stops once it has caught up",
    )
    stream.add_argument(
        "--backfill",
        action="store_true",
        help="first reread the inbox, for new catalog entries",
    )
    return parser
