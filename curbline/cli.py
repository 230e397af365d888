"""The command line. Run ``python -m curbline --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from curbline import catalog
from curbline.loads.address_book import AddressBook
from curbline.loads.archive import Archive
from curbline.loads.incremental import DELIVERY_KEY, IncrementalLoad
from curbline.loads.quarantine import Amendments, ValidatedLoad
from curbline.loads.redeliveries import LatestDeliveryTable
from curbline.loads.standard_table import standard_table
from curbline.loads.warehouse import Warehouse
from curbline.operators.columns import ColumnError
from curbline.operators.rulebook import Rulebook
from curbline.plans import jobs
from curbline.plans.feeds import FEEDS, FREETEXT, Feed, RawFeeds, standardize_feeds
from curbline.plans.user_rules import UserRules
from curbline.records import DELIVERY_COLUMNS, STANDARD_SCHEMA
from curbline.session import build_session
from curbline.sources.csv_files import export_by_source
from curbline.sources.landing import DELIVERIES_SCHEMA
from curbline.streaming.bursts import AddressBursts
from curbline.streaming.counts import AirportWindows, HourlyCounts
from curbline.streaming.ingest import FeedIngest, LandingIngest, RepeatFilter
from curbline.streaming.inputs import read_csv_stream, read_parquet_stream

Arguments = argparse.Namespace

_FEED_STREAMS = {
    "feeds": FeedIngest,
    "hourly": HourlyCounts,
    "airports": AirportWindows,
}
_SINGLE_STREAMS = {
    "landing": (LandingIngest, DELIVERIES_SCHEMA),
    "repeats": (RepeatFilter, FREETEXT.layout.schema),
    "bursts": (AddressBursts, STANDARD_SCHEMA),
}


class UsageError(ValueError):
    """The arguments do not fit together."""


def _get_feed_paths(args: Arguments) -> dict[Feed, str]:
    paths = {
        feed: path for name, feed in FEEDS.items() if (path := getattr(args, name))
    }
    if not paths:
        raise UsageError(
            f"give at least one of {', '.join(f'--{name}' for name in FEEDS)}"
        )
    return paths


def _read_raw_feeds(spark: SparkSession, args: Arguments) -> RawFeeds:
    return {
        feed: jobs.read_feed(spark, feed, path)
        for feed, path in _get_feed_paths(args).items()
    }


def _standardize(spark: SparkSession, args: Arguments) -> None:
    """Standardize one feed, from CSV or Parquet, into a CSV folder."""
    jobs.run_feed_job(
        spark, FEEDS[args.layout], args.input, args.output, args.single_file
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Standardize one or more feeds into one Parquet table."""
    user_rules = None
    if args.user_rules:
        jobs.require_outside_output(spark, args.output, *args.user_rules)
        places, rules = map(spark.read.parquet, args.user_rules)
        user_rules = UserRules(places, Rulebook(rules))
    jobs.publish_feeds(spark, _get_feed_paths(args), args.output, user_rules)


def _landing(spark: SparkSession, args: Arguments) -> None:
    """Standardize delivered files of mixed layouts into a CSV folder, setting broken ones aside."""
    jobs.run_landing_job(spark, args.input, args.output, args.rejects)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write a Parquet table of standard records as one CSV file per company."""
    jobs.require_outside_output(spark, args.output, args.records)
    export_by_source(
        spark.read.parquet(args.records), args.output, single_files=not args.parts
    )


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Standardize feeds into a table of accepted records and a quarantine."""
    ValidatedLoad(spark, args.table).load(_read_raw_feeds(spark, args))


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Retry a quarantine, allowing ISO dates, AM and PM times, and postal codes after the town."""
    print(f"{ValidatedLoad(spark, args.table).replay(Amendments())} rows released")


def _append(spark: SparkSession, args: Arguments) -> None:
    """Add feeds, as a numbered batch, to a table that can be compacted."""
    records = standardize_feeds(_read_raw_feeds(spark, args), keep=DELIVERY_COLUMNS)
    standard_table(spark, args.table).append(args.batch, records)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the batches of such a table, or of a book, and list the folders now safe to delete."""
    table = (AddressBook if args.book else standard_table)(spark, args.table)
    table.compact()
    for folder in table.superseded():
        print(folder)


def _warehouse(spark: SparkSession, args: Arguments) -> None:
    """Add a numbered load of standard records to a star schema."""
    Warehouse(spark, args.warehouse).load(args.load, spark.read.parquet(args.records))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Add the feed files that are not loaded yet to a table."""
    records = standardize_feeds(_read_raw_feeds(spark, args), keep=DELIVERY_KEY)
    print(f"{IncrementalLoad(spark, args.table).run(records)} rows added")


def _redeliver(spark: SparkSession, args: Arguments) -> None:
    """Apply delivered files to a table in which a corrected file replaces the earlier one."""
    LatestDeliveryTable(spark, args.table).apply(
        jobs.read_deliveries(spark, args.input)
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet table of standard records into the archive."""
    Archive(spark, args.archive).merge(spark.read.parquet(args.records))


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Re-clean one month of the archive with a Parquet table of rewrite rules."""
    Archive(spark, args.archive).backfill(
        args.month, Rulebook(spark.read.parquet(args.rules))
    )


def _book(spark: SparkSession, args: Arguments) -> None:
    """Count a numbered batch of standard records into the address book."""
    AddressBook(spark, args.book).upsert(args.batch, spark.read.parquet(args.records))


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the Parquet or CSV files that land in folders."""

    def watch(feed: Feed, path: str) -> DataFrame:
        if args.csv:
            return read_csv_stream(spark, path, feed.layout, args.files_per_batch)
        return read_parquet_stream(
            spark, path, feed.layout.schema, args.files_per_batch
        )

    if args.job in _FEED_STREAMS:
        raw_feeds = {
            feed: watch(feed, path) for feed, path in _get_feed_paths(args).items()
        }
        job = _FEED_STREAMS[args.job](raw_feeds, args.output)
    elif args.csv:
        raise UsageError(f"the {args.job} stream reads Parquet only")
    elif args.input:
        kind, schema = _SINGLE_STREAMS[args.job]
        job = kind(
            read_parquet_stream(spark, args.input, schema, args.files_per_batch),
            args.output,
        )
    else:
        raise UsageError(f"the {args.job} stream needs --input")
    job.start(args.every).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a data folder; "list" names them."""
    query = catalog.get_all_queries().get(args.name)
    if query is None:
        raise UsageError(f"there is no query named {args.name}")
    result = query(spark, args.data_dir, **_parse_query_options(query, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_option_defaults(query: catalog.Query) -> dict[str, Any]:
    parameters = inspect.signature(query).parameters.values()
    return {
        each.name: each.default for each in parameters if each.default is not each.empty
    }


def _parse_query_options(
    query: catalog.Query, settings: Sequence[str]
) -> dict[str, Any]:
    """Read ``name=value`` texts, each value as the type of that option's default."""
    defaults = _get_option_defaults(query)
    readers = {int: int, float: float, date: date.fromisoformat}
    options = {}
    for name, _, value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            known = ", ".join(defaults) or "none"
            raise UsageError(f"unknown option {name}; the query has {known}")
        try:
            options[name] = readers.get(type(defaults[name]), str)(value)
        except ValueError as error:
            raise UsageError(f"option {name}: {error}") from error
    return options


def _list_queries() -> None:
    for package in catalog.PACKAGES:
        print(f"{package}:")
        for name, query in catalog.get_package_queries(package).items():
            options = "".join(
                f" [{key}={value}]"
                for key, value in _get_option_defaults(query).items()
            )
            print(f"  {name}{options}\n      {inspect.getdoc(query).splitlines()[0]}")


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="curbline",
        description="Standardize, load and analyse car-service pickup feeds.",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries and their options.")

    def command(
        run: Callable[[SparkSession, Arguments], None],
        *positional: str,
        feeds: bool = False,
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for argument in positional:
            added.add_argument(argument)
        for feed in FEEDS if feeds else ():
            added.add_argument(
                f"--{feed}", metavar="PATH", help=f"input in the {feed} layout"
            )
        return added

    standardize = command(_standardize, "input", "output")
    standardize.add_argument("--layout", required=True, choices=list(FEEDS))
    standardize.add_argument(
        "--single-file", action="store_true", help="write one part file"
    )
    command(_publish, "output", feeds=True).add_argument(
        "--user-rules",
        nargs=2,
        metavar=("PLACES", "RULES"),
        help="go by whole words, and by these Parquet tables of places and rewrite rules",
    )
    command(_landing, "input", "output", "rejects")
    export = command(_export, "records", "output")
    export.add_argument(
        "--parts", action="store_true", help="allow many files per company"
    )
    command(_validate, "table", feeds=True)
    command(_replay, "table")
    command(_append, "table", feeds=True).add_argument("batch", type=int)
    command(_compact, "table").add_argument(
        "--book", action="store_true", help="an address book"
    )
    command(_warehouse, "records", "warehouse").add_argument("load", type=int)
    command(_load, "table", feeds=True)
    command(_redeliver, "input", "table")
    command(_merge, "records", "archive")
    command(_backfill, "rules", "archive").add_argument(
        "month", type=_month, help="as yyyy-mm"
    )
    command(_book, "records", "book").add_argument("batch", type=int)

    stream = command(_stream, feeds=True)
    stream.add_argument("job", choices=[*_FEED_STREAMS, *_SINGLE_STREAMS])
    stream.add_argument("output")
    stream.add_argument(
        "--input", metavar="PATH", help=f"input of {', '.join(_SINGLE_STREAMS)}"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch every so often, as "5 minutes"'
    )
    stream.add_argument(
        "--csv", action="store_true", help="the feeds arrive as headed CSV files"
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    query = command(_query, "name", "data_dir")
    query.add_argument(
        "--output", metavar="PATH", help="a new Parquet table for the result"
    )
    query.add_argument("--set", action="append", default=[], metavar="OPTION=VALUE")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (ColumnError, FileExistsError, jobs.OutputPathError, UsageError) as error:
        print(f"curbline: {error}", file=sys.stderr)
        return 2
    return 0
