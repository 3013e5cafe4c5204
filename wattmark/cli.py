"""Run the warehouse's jobs from a shell or a scheduler. A folder may be any path Spark reads."""

import argparse
import datetime as dt
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wattmark.dashboard.served import Dashboard
from wattmark.feeds import FEEDS
from wattmark.ingest import planning
from wattmark.ingest.extract import extract
from wattmark.ingest.transports import HttpTransport
from wattmark.plans import load_log, refresh
from wattmark.plans.silver import SilverTable, report_rejects
from wattmark.scratch import workspace
from wattmark.session import build_session
from wattmark.sources.exports import export_parquet, query_exports
from wattmark.sources.inputs import read_histories, read_table
from wattmark.sources.landing import LandingArea, read_envelope_files
from wattmark.sources.warehouse import Warehouse
from wattmark.streaming.tables import silver_job

QUERY_PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "history",
    "dashboard",
    "analysis",
    "models",
    "streaming",
)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public DataFrame-returning functions of each `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"wattmark.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the latest days for every zone, refresh the warehouse and export the gold tables."""
    failed_count = refresh.extract_and_refresh(
        runs=planning.daily_runs(read_table(spark, args.input, "zones"), args.at),
        sites=read_table(spark, args.input, "weather_sites"),
        transport=HttpTransport(args.grid_url, args.weather_url, args.connections),
        landing=LandingArea(spark, args.raw),
        warehouse=_open_warehouse(spark, args),
        export_folder=args.export,
        incremental=args.incremental,
    )
    report_rejects(_open_warehouse(spark, args))
    _exit_on_failed_requests(failed_count)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the months of a date range for every zone, without loading them."""
    zones = read_table(spark, args.input, "zones")
    failed_count = extract(
        runs=planning.backfill_runs(zones, args.at, args.first_day, args.last_day),
        sites=read_table(spark, args.input, "weather_sites"),
        transport=HttpTransport(args.grid_url, args.weather_url, args.connections),
        landing=LandingArea(spark, args.raw),
        failures=refresh.failed_requests(_open_warehouse(spark, args)),
        source=args.source,
    )
    _exit_on_failed_requests(failed_count)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the raw documents from an input folder to the landing area."""
    LandingArea(spark, args.raw).land(read_table(spark, args.input, "raw_documents"))


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import one zone's YYYY-MM.json files, one envelope per file, into the landing area."""
    LandingArea(spark, args.raw).land(
        read_envelope_files(spark, args.files, args.zone, args.feed)
    )


def _seed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Seed the silver layer from the history tables in an input folder."""
    refresh.seed_silver(_open_warehouse(spark, args), read_histories(spark, args.input))


def _historical_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all layers from every landed document."""
    refresh.historical_load(LandingArea(spark, args.raw), _open_warehouse(spark, args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the newly landed documents, rebuild gold and export it."""
    warehouse = _open_warehouse(spark, args)
    refresh.refresh(
        LandingArea(spark, args.raw), warehouse, args.export, args.incremental
    )
    report_rejects(warehouse)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each new delivery into silver separately and log its load metrics."""
    load_log.load_deliveries(LandingArea(spark, args.raw), _open_warehouse(spark, args))
    report_rejects(_open_warehouse(spark, args))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export every gold table to Parquet."""
    export_parquet(
        _open_warehouse(spark, args), args.export, incremental=args.incremental
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed's documents into its silver table as they land."""
    documents = LandingArea(spark, args.raw).stream(args.files_per_batch)
    silver = SilverTable(_open_warehouse(spark, args), FEEDS_BY_NAME[args.feed])
    silver_job(documents, silver).start(args.checkpoint, args.every).awaitTermination()


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the dashboard datasets for a period as CSV."""
    Dashboard(spark, args.export, args.start, args.end, args.zones).write_csv(args.csv)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the exported tables."""
    _write_or_show(
        query_exports(spark, args.export, args.statement, dict(args.parameter)), args
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one named query on an input folder."""
    _write_or_show(discover_queries()[args.query](spark, args.input), args)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _exit_on_failed_requests(failed_count: int) -> None:
    """Exit non-zero if any request failed, to alert the scheduler. Call after all other work."""
    if failed_count:
        raise SystemExit(
            f"{failed_count} requests failed; the audit layer's failed_requests lists them"
        )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _instant(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _parameter(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _option_specs() -> dict[str, dict[str, Any]]:
    parse_date = dt.date.fromisoformat
    return {
        "--input": dict(required=True, help="folder of the input tables"),
        "--raw": dict(required=True, help="folder of the landing area"),
        "--warehouse": dict(required=True, help="folder of the warehouse"),
        "--name": dict(help="start of the warehouse's namespace names in the catalog"),
        "--export": dict(required=True, help="folder of the exported gold tables"),
        "--grid-url": dict(
            required=True, help="grid address, with {zone_id} and {endpoint}"
        ),
        "--weather-url": dict(required=True, help="address of the weather service"),
        "--connections": dict(type=int, default=8, help="most calls under way at once"),
        "--at": dict(
            type=_instant, default=dt.datetime.now(dt.UTC), help="time of the run"
        ),
        "--incremental": dict(
            action="store_true", help="write only the months that have changed"
        ),
        "--first-day": dict(
            required=True, type=parse_date, help="first day to extract"
        ),
        "--last-day": dict(required=True, type=parse_date, help="last day to extract"),
        "--source": dict(choices=planning.SOURCES, default=planning.ALL_SOURCES),
        "--files": dict(required=True, help="folder of the files to take in"),
        "--zone": dict(
            required=True, type=int, help="id of the zone that the files are for"
        ),
        "--feed": dict(required=True, choices=FEEDS_BY_NAME),
        "--checkpoint": dict(
            required=True, help="shared folder for the stream's progress"
        ),
        "--every": dict(help="keep running and look this often, as in '5 minutes'"),
        "--files-per-batch": dict(type=int, default=1000),
        "--csv": dict(required=True, help="folder to write the CSV data sets to"),
        "--start": dict(type=parse_date, help="first day to show"),
        "--end": dict(type=parse_date, help="last day to show"),
        "--zones": dict(
            type=int, nargs="+", default=(), help="ids of the zones to show"
        ),
        "--parameter": dict(
            type=_parameter, action="append", default=[], metavar="NAME=VALUE"
        ),
        "--output": dict(
            help="new folder for the result as Parquet, instead of a preview"
        ),
        "statement": dict(help="SQL text, with parameters written as :name"),
        "query": dict(
            choices=sorted(discover_queries()),
            metavar="NAME",
            help="one of %(choices)s",
        ),
    }


def _build_parser() -> argparse.ArgumentParser:
    warehouse_opts = "--warehouse --name"
    api_opts = "--grid-url --weather-url --connections --at"
    commands = {
        _daily_run: f"--input --raw {warehouse_opts} --export --incremental {api_opts}",
        _backfill: f"--input --raw {warehouse_opts} --first-day --last-day --source {api_opts}",
        _land: "--input --raw",
        _import_files: "--files --zone --feed --raw",
        _seed: f"--input {warehouse_opts}",
        _historical_load: f"--raw {warehouse_opts}",
        _load: f"--raw {warehouse_opts}",
        _refresh: f"--raw {warehouse_opts} --export --incremental",
        _export: f"{warehouse_opts} --export --incremental",
        _stream: f"--raw --feed {warehouse_opts} --checkpoint --every --files-per-batch",
        _dashboard: "--export --csv --start --end --zones",
        _sql: "statement --export --parameter --output",
        _query: "query --input --output",
    }
    parser = argparse.ArgumentParser(prog="wattmark", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _option_specs()
    for handler, option_names in commands.items():
        name = handler.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattmark").setLevel(logging.INFO)
    spark = build_session(args.master)
    with workspace(spark):
        args.run(spark, args)
