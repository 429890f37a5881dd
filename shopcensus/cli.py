"""Command-line interface: `python -m shopcensus <command> ...`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shopcensus.jobs.bucketed import build_bucketed
from shopcensus.jobs.build import (
    StaleTableError,
    build_directory,
    read_drop_ledger,
    estimate_sales,
)
from shopcensus.jobs.crawl_load import load_crawl_lines
from shopcensus.jobs.export import export_directory
from shopcensus.jobs.publish import publish_stages
from shopcensus.jobs.store import update_store
from shopcensus.session import get_spark_session
from shopcensus.settings import DEFAULTS, Settings
from shopcensus.sources.inputs import Inputs, SchemaError
from shopcensus.sources.tables import Table
from shopcensus.streaming.alerts import PriceSwings, RecycledListings
from shopcensus.streaming.crawl import CrawlVisits, ProvinceCoverage
from shopcensus.streaming.landing import SnapshotLanding
from shopcensus.streaming.pairing import CatalogPairing
from shopcensus.streaming.sales import MonthlyRollup, MonthlySales

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "jobs.queries",
    "audits.queries",
    "reports.queries",
    "linkage.queries",
    "sketches.queries",
    "models.queries",
    "streaming.queries",
    "explore.tables",
    "explore.shops",
    "explore.series",
    "explore.timing",
)
_STREAMING_JOBS = {
    "landing": lambda spark, args: SnapshotLanding(spark, args.output),
    "rollup": lambda spark, args: MonthlyRollup(spark, args.output),
    "sales": lambda spark, args: MonthlySales(spark, args.output, args.settings),
    "price-swings": lambda spark, args: PriceSwings(spark, args.output, args.settings),
    "recycled": lambda spark, args: RecycledListings(spark, args.output, args.settings),
    "visits": lambda spark, args: CrawlVisits(spark, args.output),
    "pairing": lambda spark, args: CatalogPairing(spark, args.output),
    "coverage": lambda spark, args: ProvinceCoverage(
        spark, args.output, Inputs(spark, args.inputs).profiles
    ),
}


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"shopcensus.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the directory, storing every stage as a table."""
    inputs = Inputs(spark, args.inputs)
    keep_stages = not args.directory_only
    directory = build_directory(
        inputs, args.output, args.settings, args.resume, keep_stages, args.ledger
    )
    directory.groupBy("umkm").count().show()
    if args.ledger:
        read_drop_ledger(spark, args.output).show(100, truncate=False)


def _bucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all stages as tables of a database, bucketed for joins by listing."""
    inputs = Inputs(spark, args.inputs)
    directory = build_bucketed(inputs, args.database, args.output, args.settings)
    directory.groupBy("umkm").count().show()


def _estimate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store clean monthly sales, from the snapshots alone."""
    totals = estimate_sales(
        Inputs(spark, args.inputs), args.output, args.settings, args.resume
    )
    totals.orderBy("yearmonth").show(120)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply a delivery and recrawled profiles to a store, through to its directory."""
    changes = update_store(Inputs(spark, args.inputs), args.output, args.settings)
    changes.groupBy("change").count().show()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build all stages and publish them as tables of a database in the session's catalog."""
    inputs = Inputs(spark, args.inputs)
    publish_stages(inputs, args.database, args.output, args.settings, args.replace)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a stored directory as ranked CSV files per size tier."""
    export_directory(Table(spark, args.table).read(), args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the scraper's JSON lines, and quarantine the bad ones."""
    loaded = load_crawl_lines(Inputs(spark, args.inputs).crawl_lines, args.output)
    loaded.groupBy("status").count().show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a folder of arriving Parquet files with a streaming job."""
    job = _STREAMING_JOBS[args.job](spark, args)
    job.start(args.inbox, args.every, args.batch_bytes).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write any stage, audit, report or model result as a new Parquet folder."""
    discover_queries()[args.name](spark, args.inputs).write.parquet(args.output)


def _settings_file(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_ARGUMENTS = {
    "inputs": {"help": "folder that holds the input tables"},
    "--inputs": {"help": "folder that holds shop_profiles, for the coverage job"},
    "output": {"help": "folder to write to"},
    "table": {"help": "path of a stored shop_directory table"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "--every": {
        "help": "keep running at an interval like '5 minutes' instead of catching up once"
    },
    "--batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of about this size",
    },
    "database": {"help": "database that holds the published tables"},
    "--replace": {
        "action": "store_true",
        "help": "move existing tables to the new edition",
    },
    "--settings": {
        "type": _settings_file,
        "default": DEFAULTS,
        "help": "JSON file of settings",
    },
    "--resume": {
        "action": "store_true",
        "help": "reuse the stages that a stopped run finished",
    },
    "--ledger": {
        "action": "store_true",
        "help": "keep count of the rows that each stage drops",
    },
    "--directory-only": {"action": "store_true", "help": "store only the last stage"},
}
_COMMANDS = {
    _build: [
        "inputs",
        "output",
        "--settings",
        "--resume",
        "--directory-only",
        "--ledger",
    ],
    _bucket: ["inputs", "database", "output", "--settings"],
    _estimate: ["inputs", "output", "--settings", "--resume"],
    _update: ["inputs", "output", "--settings"],
    _publish: ["inputs", "database", "output", "--settings", "--replace"],
    _export: ["table", "output"],
    _load: ["inputs", "output"],
    _stream: [
        "job",
        "inbox",
        "output",
        "--every",
        "--batch-bytes",
        "--settings",
        "--inputs",
    ],
    _query: ["name", "inputs", "output"],
}


def _build_parser() -> argparse.ArgumentParser:
    query_name_spec = {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    }
    arg_specs = _ARGUMENTS | {"name": query_name_spec}
    parser = argparse.ArgumentParser(prog="shopcensus")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.job == "coverage" and args.inputs is None:
        parser.error("the coverage job needs --inputs")
    try:
        args.run(SparkSession.getActiveSession() or get_spark_session(), args)
    except (FileExistsError, FileNotFoundError, SchemaError, StaleTableError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
