"""Load, rank and validate country-by-year market data on Spark."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketpanel import model
from marketpanel.operators.constraints import CheckFailedError
from marketpanel.operators.resolution import build_reconciliation_details
from marketpanel.plans import dashboard, deliveries, load, ranking, revisions
from marketpanel.queries import catalog
from marketpanel.queries.dataset import Dataset
from marketpanel.runtime.session import build_session
from marketpanel.sources import tables
from marketpanel.sources.database import connect
from marketpanel.sources.warehouse import (
    ConcurrentReleaseError,
    TableNotFound,
    Warehouse,
)
from marketpanel.streaming import landing
from marketpanel.streaming import revisions as feed_jobs

FOLDERS = {
    "tables": "folder of the Parquet source tables",
    "files": "folder of one delivery's CSV files",
    "warehouse": "folder of the warehouse",
    "landing": "folder in which new files appear",
}

MAX_NAMES_SHOWN = 100

LAYERS = {"core": model.CORE, "marts": model.MARTS}

FEED_JOBS = {
    "latest_values": feed_jobs.latest_values,
    "release_activity": feed_jobs.release_activity,
    "revision_jumps": feed_jobs.revision_jumps,
}
RESOLVING_FEED_JOBS = {
    "name_gate": feed_jobs.name_gate,
    "global_trend": feed_jobs.global_trend,
}


class CommandError(Exception):
    """Raised when a CLI command cannot be completed."""


# Errors with self-explanatory messages, reported without a traceback.
HANDLED_ERRORS = (
    AnalysisException,
    CheckFailedError,
    ConcurrentReleaseError,
    CommandError,
    TableNotFound,
    ValueError,
)


def run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the listed jobs on the source tables."""
    job = catalog.discover_jobs()[args.job]
    cli_options = {
        "warehouse_dir": args.warehouse,
        "pattern": args.pattern,
        "strict": args.strict,
    }
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise CommandError(f"{args.job} takes no {' or '.join(sorted(unsupported))}")
    return job(spark, args.tables, **options)


def _show_name_report(report: DataFrame) -> None:
    if not report.isEmpty():
        report.orderBy("status", "source_name").show(MAX_NAMES_SHOWN, truncate=False)


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the warehouse from CSV files, aborting without changes if any check fails."""
    run = deliveries.rebuild_from_folder(spark, args.files, args.warehouse)
    name_report = deliveries.read_reconciliations(spark, args.warehouse)
    _show_name_report(
        name_report.filter(name_report.delivery == run.delivery).drop("delivery")
    )
    if run.findings:
        raise CommandError(
            f"stopped by check '{run.outcome}'; its findings are in {run.findings}"
        )
    return run.report()


def convert(spark: SparkSession, args: Namespace) -> None:
    """Convert a delivery's CSV files to source tables for profiling or validation with 'run'."""
    deliveries.convert_delivery(spark, args.files, args.tables)


def rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the schema, load and marts stages on the source tables as a single release."""
    warehouse = Warehouse(spark, args.warehouse)
    load.rebuild(warehouse, Dataset(spark, args.tables).sources, args.strict)
    _show_name_report(
        build_reconciliation_details(warehouse.current().read_with_rejects(model.NAMES))
    )
    return load.get_row_counts(warehouse.current())


def schema_stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recreate the warehouse schema with empty, typed tables."""
    with Warehouse(spark, args.warehouse).release() as release:
        load.create_schema(release)
    return load.get_row_counts(release)


def load_stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the star schema from the source tables."""
    with Warehouse(spark, args.warehouse).release() as release:
        load.load_core(release, Dataset(spark, args.tables).sources, args.strict)
    _show_name_report(
        build_reconciliation_details(release.read_with_rejects(model.NAMES))
    )
    return load.compute_control_totals(release)


def marts_stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the marts from the stored star schema."""
    with Warehouse(spark, args.warehouse).release() as release:
        load.build_marts(release)
    return load.summarise_marts(release)


def revise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the revisions table into the warehouse and refresh the marts."""
    dataset = Dataset(spark, args.tables)
    warehouse = Warehouse(spark, args.warehouse)
    feed, register, rules, population = dataset.open(
        tables.REVISIONS, tables.REGISTER, tables.RULES, tables.POPULATION
    )
    revisions.publish_revisions(
        warehouse, feed, register, rules, tables.parse_population_lines(population)
    )
    return load.get_row_counts(warehouse.current())


def rank(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank markets from the stored marts using configurable weights."""
    strategy = ranking.Strategy(
        *(getattr(args, field.name) for field in fields(ranking.Strategy))
    )
    marts = Warehouse(spark, args.warehouse).current()
    markets = ranking.join_metrics(
        marts.read(model.MARKET_SCORECARD), marts.read(model.PER_CAPITA_GROWTH)
    )
    return ranking.rank_markets(markets, strategy, args.length)


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the stored marts, available as marts.<name>."""
    reader = dashboard.MartReader(Warehouse(spark, args.warehouse).current())
    return reader.query(args.query, **args.parameters)


def copy_to_database(spark: SparkSession, args: Namespace) -> None:
    """Copy the star schema or the marts to a relational database, overwriting existing tables."""
    snapshot = Warehouse(spark, args.warehouse).current()
    load.copy_to_database(snapshot, connect(spark, args.url), LAYERS[args.layer])


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing directory, resuming from its last checkpoint."""
    if args.job in FEED_JOBS:
        job = FEED_JOBS[args.job](feed_jobs.read_feed(spark, args.landing))
    elif args.job not in RESOLVING_FEED_JOBS:
        job = landing.stage_observations(spark, args.landing)
    elif args.tables:
        lookups = Dataset(spark, args.tables).open(tables.REGISTER, tables.RULES)
        job = RESOLVING_FEED_JOBS[args.job](
            feed_jobs.read_feed(spark, args.landing), *lookups
        )
    else:
        raise CommandError(f"{args.job} needs --tables for the register and the rules")
    warehouse = Warehouse(spark, args.warehouse)
    if args.compact:
        with warehouse.release() as release:
            release.compact(*job.tables)
    job.start(warehouse, args.every).awaitTermination()


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List warehouse directories and files that the current tables no longer reference."""
    for path in Warehouse(spark, args.warehouse).current().superseded_folders():
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="marketpanel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the jobs that 'run' knows.").set_defaults(
        action=None
    )

    def add_command(name: str, action: Callable, *dir_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in dir_options:
            subparser.add_argument(
                f"--{option}", required=True, metavar="DIR", help=FOLDERS[option]
            )
        if inspect.signature(action).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", metavar="DIR", help="write the result here as Parquet"
            )
            subparser.add_argument(
                "--rows", type=int, default=30, help="rows to print otherwise"
            )
        return subparser

    run_parser = add_command("run", run_job, "tables")
    run_parser.add_argument("job", choices=catalog.discover_jobs(), metavar="JOB")
    run_parser.add_argument(
        "--warehouse", metavar="DIR", help="keep the tables that the job stores here"
    )
    run_parser.add_argument(
        "--pattern", help="a regular expression, for jobs that search names"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail if the job finds a violation"
    )

    add_command("ingest", ingest, "files", "warehouse")
    add_command("convert", convert, "files", "tables")
    for name, action in (("rebuild", rebuild), ("load", load_stage)):
        add_command(name, action, "tables", "warehouse").add_argument(
            "--strict",
            action="store_true",
            help="stop instead of setting anything aside",
        )
    add_command("schema", schema_stage, "warehouse")
    add_command("marts", marts_stage, "warehouse")
    add_command("revise", revise, "tables", "warehouse")

    rank_parser = add_command("rank", rank, "warehouse")
    rank_parser.add_argument("--length", type=int, default=ranking.SHORTLIST_LENGTH)
    for field in fields(ranking.Strategy):
        flag = "--" + field.name.replace("_", "-")
        rank_parser.add_argument(
            flag, type=field.type, default=field.default, help="default %(default)s"
        )

    sql_parser = add_command("sql", sql, "warehouse")
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--parameters", type=json.loads, default={}, help="each :name, as JSON"
    )

    copy_parser = add_command("copy", copy_to_database, "warehouse")
    copy_parser.add_argument("layer", choices=LAYERS)
    copy_parser.add_argument(
        "url", nargs="?", help="JDBC URL, by default that in MARKETPANEL_DB_URL"
    )

    watch_parser = add_command("watch", watch, "landing", "warehouse")
    watch_parser.add_argument(
        "job", choices=[*FEED_JOBS, *RESOLVING_FEED_JOBS, "stage_observations"]
    )
    watch_parser.add_argument("--tables", metavar="DIR", help=FOLDERS["tables"])
    watch_parser.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    watch_parser.add_argument(
        "--compact", action="store_true", help="merge the job's small files first"
    )

    add_command("superseded", list_superseded, "warehouse")
    return parser


def _print_jobs() -> None:
    for module in catalog.JOB_MODULES:
        print(f"\n{module.__doc__}")
        for name, job in catalog.discover_jobs(module).items():
            print(f"  {name:31}{job.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.action is None:
        _print_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.action(build_session(), args)
    except HANDLED_ERRORS as error:
        print(error, *getattr(error, "__notes__", ()), sep="\n", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
