"""The command line: create and load a warehouse, maintain it, and ask it questions."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from dinemart import defaults
from dinemart.loads import batch, evolving, repair, resumable, retention
from dinemart.loads.rehearsal import copy_tables
from dinemart.loads.summary import DailySales, Files, PlaceRatings
from dinemart.quality.feeds import quarantine
from dinemart.quality.loads import reconcile
from dinemart.registry import discover_queries, get_query_parameters
from dinemart.report import build_summary_report
from dinemart.schemas import PLACE_FEED, TABLE_SCHEMAS, USER_FEED
from dinemart.session import build_session
from dinemart.sources.deliveries import read_lines, stream_lines
from dinemart.sources.feeds import stream_visits
from dinemart.sources.tables import Tables
from dinemart.sources.versioned import VersionedTable
from dinemart.sources.warehouse import Warehouse
from dinemart.sql.views import run_sql
from dinemart.streaming.boards import HourlySales, SalesLeaderboard, TopRatedLists
from dinemart.streaming.loads import keep_places_loaded, keep_users_loaded
from dinemart.streaming.visits import DistinctVisits, VisitGaps

_FEEDS = {"places": PLACE_FEED, "users": USER_FEED}

_LIVE_TABLES = {
    "distinct-visits": lambda tables, location: DistinctVisits(tables.spark, location),
    "visit-gaps": lambda tables, location: VisitGaps(tables.spark, location),
    "leaderboard": lambda tables, location: SalesLeaderboard(tables.places, location),
    "hourly-sales": lambda tables, location: HourlySales(tables.places, location),
    "top-rated": lambda tables, location: TopRatedLists(tables.places, location),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(arguments)


def create(arguments: argparse.Namespace) -> None:
    """Create the database and its three tables if they are missing."""
    warehouse = _open_warehouse(arguments)
    if arguments.fill_from:
        copy_tables(
            warehouse, Tables(warehouse.spark, arguments.fill_from), *TABLE_SCHEMAS
        )


def load_places(arguments: argparse.Namespace) -> None:
    """Merge delivered place files into the place dimension."""
    batch.load_place_files(
        _open_warehouse(arguments),
        arguments.input,
        loaded_at=arguments.loaded_at,
        multiline=arguments.multiline,
    )


def load_users(arguments: argparse.Namespace) -> None:
    """Append the visits of delivered user files and merge their profiles."""
    batch.load_user_files(
        _open_warehouse(arguments),
        arguments.input,
        loaded_at=arguments.loaded_at,
        multiline=arguments.multiline,
        only_new_visits=arguments.only_new_visits,
    )


def load_users_evolving(arguments: argparse.Namespace) -> None:
    """Load user files, adding a column for every field that is new."""
    evolving.load_user_files_evolving(_open_warehouse(arguments), arguments.input)


def load_user_deliveries(arguments: argparse.Namespace) -> None:
    """Load the user deliveries that are not loaded yet; safe to run again after a failure."""
    for step in resumable.load_user_deliveries(
        _open_warehouse(arguments), arguments.input
    ):
        print(f"loaded the {step.part} of delivery {step.delivery}")


def follow(arguments: argparse.Namespace) -> None:
    """Keep loading the files of a feed as they arrive."""
    warehouse = _open_warehouse(arguments)
    keep_loaded = (
        keep_places_loaded if arguments.feed == "places" else keep_users_loaded
    )
    checkpoint = str(warehouse.root / "checkpoints" / _FEEDS[arguments.feed].name)
    writer = keep_loaded(
        warehouse,
        stream_lines(warehouse.spark, arguments.input, arguments.max_files),
        checkpoint,
    )
    _run_streams([writer], arguments.every)


def watch(arguments: argparse.Namespace) -> None:
    """Keep a live table current with the visits in arriving user files; show it once caught up."""
    tables = Tables(build_session(), arguments.data_dir)
    job = _LIVE_TABLES[arguments.kind](tables, arguments.table)
    _run_streams(
        job.writers(stream_visits(tables.spark, arguments.input, arguments.max_files)),
        arguments.every,
    )
    _write_or_show(job.read(), arguments)


def set_aside(arguments: argparse.Namespace) -> None:
    """Store the delivered lines that the loads reject, each with its reason."""
    spark = build_session()
    quarantine(
        {_FEEDS[arguments.feed]: read_lines(spark, arguments.input)},
        VersionedTable(spark, arguments.table),
    )


def remove_copies(arguments: argparse.Namespace) -> None:
    """Keep only the latest copy of each visit in the fact table."""
    repair.remove_copies(_open_warehouse(arguments))


def compact(arguments: argparse.Namespace) -> None:
    """Merge the small files that late visits have left in the fact table."""
    repair.compact(_open_warehouse(arguments))


def refresh_daily_sales(arguments: argparse.Namespace) -> None:
    """Bring the warehouse's daily sales summary up to date."""
    warehouse = _open_warehouse(arguments)
    DailySales(warehouse.spark, str(warehouse.root / "daily_place_sales")).refresh_from(
        Files(warehouse)
    )


def refresh_place_ratings(arguments: argparse.Namespace) -> None:
    """Bring the warehouse's summary of ratings per place up to date."""
    warehouse = _open_warehouse(arguments)
    PlaceRatings(warehouse.spark, str(warehouse.root / "place_ratings")).refresh_from(
        Files(warehouse)
    )


def purge(arguments: argparse.Namespace) -> None:
    """Fill a new warehouse with this one's tables, without the personal data of users who have lapsed."""
    source = _open_warehouse(arguments)
    target = Warehouse(source.spark, arguments.into, f"{arguments.database}_purged")
    retention.purge_into(target, source, arguments.cutoff)


def check_deliveries(arguments: argparse.Namespace) -> None:
    """Compare delivered user files with the visits that were loaded from them."""
    tables = Tables(build_session(), arguments.data_dir)
    _write_or_show(
        reconcile(read_lines(tables.spark, arguments.input), tables.visits), arguments
    )


def report(arguments: argparse.Namespace) -> None:
    """Answer the five standing questions."""
    tables = Tables(build_session(), arguments.data_dir)
    _write_or_show(
        build_summary_report(
            tables,
            arguments.start,
            arguments.end,
            arguments.day,
            arguments.user,
            arguments.n,
        ),
        arguments,
    )


def query(arguments: argparse.Namespace) -> None:
    """Run a named query."""
    named = discover_queries()[arguments.name]
    known = get_query_parameters(named)
    unknown = [name for name, _ in arguments.parameters if name not in known]
    if unknown:
        raise SystemExit(
            f"{arguments.name} has no parameter {unknown[0]}; it has: {', '.join(known) or 'none'}"
        )
    values = {
        name: text if isinstance(known[name], str) else _parse_value(text)
        for name, text in arguments.parameters
    }
    _write_or_show(named(build_session(), arguments.data_dir, **values), arguments)


def sql(arguments: argparse.Namespace) -> None:
    """Run a SQL statement over the warehouse's views."""
    values = {name: _parse_value(text) for name, text in arguments.parameters}
    _write_or_show(
        run_sql(
            Tables(build_session(), arguments.data_dir), arguments.statement, values
        ),
        arguments,
    )


def list_queries(arguments: argparse.Namespace) -> None:
    """List the named queries with their parameters."""
    for name, named in discover_queries().items():
        parameters = ", ".join(
            f"{parameter}={default}"
            for parameter, default in get_query_parameters(named).items()
        )
        print(f"{name}({parameters})\n    {named.__doc__}")


def _build_parser() -> argparse.ArgumentParser:
    writes = argparse.ArgumentParser(add_help=False)
    writes.add_argument(
        "--warehouse", required=True, help="the root folder of the warehouse"
    )
    writes.add_argument(
        "--database", default="dinemart", help="its name in the catalog"
    )

    of_feed = argparse.ArgumentParser(add_help=False)
    of_feed.add_argument("feed", choices=_FEEDS)

    of_kind = argparse.ArgumentParser(add_help=False)
    of_kind.add_argument("kind", choices=_LIVE_TABLES)

    takes_input = argparse.ArgumentParser(add_help=False)
    takes_input.add_argument("input", help="a delivered file, or a folder of them")

    file_options = argparse.ArgumentParser(add_help=False)
    file_options.add_argument(
        "--loaded-at",
        help="the stamp for files outside a delivery folder; default: now",
    )
    file_options.add_argument(
        "--multiline", action="store_true", help="each file holds one JSON array"
    )

    streams = argparse.ArgumentParser(add_help=False)
    streams.add_argument(
        "--every",
        help="look for files this often, like '1 minute'; default: catch up and stop",
    )
    streams.add_argument("--max-files", type=int, help="the most files in one batch")

    answers = argparse.ArgumentParser(add_help=False)
    answers.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        help="a warehouse's root folder, or an extract",
    )
    answers.add_argument(
        "--output", help="write the whole answer to this new Parquet folder"
    )
    answers.add_argument(
        "--rows", type=int, default=20, help="how many rows to print otherwise"
    )

    takes_values = argparse.ArgumentParser(add_help=False)
    takes_values.add_argument(
        "--set",
        dest="parameters",
        metavar="NAME=VALUE",
        type=_pair,
        action="append",
        default=[],
    )

    parser = argparse.ArgumentParser(prog="dinemart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(create, writes).add_argument(
        "--fill-from", help="copy the tables from this extract"
    )
    add(load_places, takes_input, writes, file_options)
    add(load_users, takes_input, writes, file_options).add_argument(
        "--only-new-visits",
        action="store_true",
        help="leave out visits that the fact holds already",
    )
    add(load_users_evolving, takes_input, writes)
    add(load_user_deliveries, takes_input, writes)
    add(follow, of_feed, takes_input, writes, streams)
    add(watch, of_kind, takes_input, answers, streams).add_argument(
        "--table", required=True, help="the table's folder"
    )
    add(set_aside, of_feed, takes_input).add_argument(
        "--table", required=True, help="the folder of the quarantine"
    )
    add(remove_copies, writes)
    add(compact, writes)
    add(refresh_daily_sales, writes)
    add(refresh_place_ratings, writes)
    purging = add(purge, writes)
    purging.add_argument(
        "--cutoff",
        required=True,
        help="users have lapsed if nothing of theirs was loaded since",
    )
    purging.add_argument(
        "--into", required=True, help="the root folder of the new warehouse"
    )
    add(check_deliveries, takes_input, answers)
    reporting = add(report, answers)
    reporting.add_argument(
        "--start",
        default=defaults.SALES_START,
        help="the first day of the sales period",
    )
    reporting.add_argument("--end", default=defaults.SALES_END, help="its last day")
    reporting.add_argument(
        "--day", default=defaults.VISIT_DAY, help="the day of the visit gaps"
    )
    reporting.add_argument("--user", default=defaults.USER, help="whom to recommend to")
    reporting.add_argument("-n", type=int, default=3, help="the length of the lists")
    add(query, answers, takes_values).add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    add(sql, answers, takes_values).add_argument(
        "statement", help="SQL, with :name for each value"
    )
    add(list_queries)
    return parser


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse, arguments.database)


def _run_streams(writers: Sequence[DataStreamWriter], every: str | None) -> None:
    """Run the streams until all have ended or one has failed."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    running = [writer.trigger(**trigger).start() for writer in writers]
    while running:
        running = [
            stream for stream in running if not stream.awaitTermination(timeout=1)
        ]


def _write_or_show(answer: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        answer.write.parquet(arguments.output)
    else:
        answer.show(arguments.rows, truncate=False)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_value(text: str) -> object:
    """A number, a boolean or an object if the text is one in JSON; otherwise the text itself."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text
