"""Strict rebuild from a delivery of CSV files: publish all tables, or abort and report why."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from marketpanel import model
from marketpanel.functions.sql import exprs, literal, empty_query
from marketpanel.operators.constraints import CheckFailedError
from marketpanel.operators.joins import union_with_label, union_all
from marketpanel.operators.ordering import rank_rows
from marketpanel.operators.reshape import scatter_years
from marketpanel.operators.resolution import (
    build_reconciliation_details,
    check_unresolved_names,
)
from marketpanel.plans import load, star
from marketpanel.plans.star import Sources
from marketpanel.runtime.scratch import materialize, new_scratch_path, scratch_scope
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources import csv_files, exports, tables
from marketpanel.sources.csv_files import Deliveries
from marketpanel.sources.warehouse import WarehouseSnapshot, Release, Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"

MAX_CONCURRENT_REBUILDS = 8
MAX_LOGGED_REPORT_ROWS = 100

ROW_COUNT_TABLES = {
    "dim_rows": model.DIM_COUNTRY,
    "coffee_rows": model.FACT_COFFEE,
    "population_rows": model.FACT_POPULATION,
    "scorecard_rows": model.MARKET_SCORECARD,
}

RECONCILIATIONS = Table(
    "reports.delivery_names",
    {
        "delivery": "string",
        "status": "string",
        "source_name": "string",
        "name_count": "bigint",
        "bad_target": "string",
        "gate_passed": "boolean",
    },
)

_FILE_ORDER = "struct(file_no, file_path, line_no)"


@dataclass(frozen=True)
class RebuildResult:
    """The result of one rebuild.

    Attributes:
        delivery: The delivery name, which identifies its report in :func:`read_reconciliations`.
        outcome: 'published', or the check that failed: 'bad_header', 'malformed',
            'unresolved' or 'constraint'.
        edition: The warehouse snapshot visible to readers after the run.
        findings: For a failed run, the Parquet directory with all violations of the failed check.
    """

    delivery: str
    outcome: str
    edition: WarehouseSnapshot
    findings: str | None = None

    def report(self) -> DataFrame:
        """Return one row with the outcome and the row counts of the main stored tables."""
        return build_run_report(self.edition.spark, [self]).drop("delivery")


def build_run_report(spark: SparkSession, runs: Sequence[RebuildResult]) -> DataFrame:
    """Report each run's outcome and row counts in one aggregation that reads each snapshot once."""
    dfs = [
        spark.sql(
            empty_query(
                {"counted": "string", "delivery": "string", "outcome": "string"}
            )
        )
    ]
    for version, snapshot in {run.edition.number: run.edition for run in runs}.items():
        run_structs = ", ".join(
            f"struct({literal(run.delivery)} AS delivery, {literal(run.outcome)} AS outcome)"
            for run in runs
            if run.edition.number == version
        )
        table_dfs = {
            name: snapshot.read(table) for name, table in ROW_COUNT_TABLES.items()
        }
        for name, df in (table_dfs | {"run": spark.range(1, numPartitions=1)}).items():
            dfs.append(
                df.selectExpr(f"'{name}' AS counted", f"inline(array({run_structs}))")
            )
    count_exprs = (
        f"count_if(counted = '{name}') AS {name}" for name in ROW_COUNT_TABLES
    )
    return union_all(dfs).groupBy("delivery", "outcome").agg(*exprs(*count_exprs))


def read_reconciliations(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read each delivery's reconciliation report from its latest run to reach name resolution."""
    return _open_report_store(spark, warehouse_dir).read(RECONCILIATIONS)


def _open_report_store(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Open the report store. It has its own releases because failed runs publish only reports."""
    return Warehouse(spark, f"{warehouse_dir}/deliveries")


def _scan_deliveries(spark: SparkSession, source_dirs: Mapping[str, str]) -> Deliveries:
    return Deliveries(
        spark,
        {
            name: csv_files.find_sources(spark, path)
            for name, path in source_dirs.items()
        },
    )


def _build_sources(files: Deliveries, name: str) -> Sources:
    def read_with_file_order(dialect: exports.Dialect) -> DataFrame:
        return files.records(name, dialect).selectExpr(
            f"{_FILE_ORDER} line_no", *dialect.columns
        )

    population = files.records(name, exports.POPULATION)
    return Sources(
        files.records(name, exports.OBSERVATIONS),
        register=read_with_file_order(exports.CODES),
        rules=read_with_file_order(exports.OVERRIDES),
        population=population.selectExpr("country_code AS iso3", "series"),
    )


def convert_delivery(spark: SparkSession, source_dir: str, data_dir: str) -> None:
    """Convert a delivery to the four Parquet source tables, so that any job can run on it."""
    read_records = partial(
        _scan_deliveries(spark, {source_dir: source_dir}).records, source_dir
    )

    def read_with_line_numbers(dialect: exports.Dialect, **renames: str) -> DataFrame:
        lines = rank_rows(
            read_records(dialect).selectExpr("*", f"{_FILE_ORDER} place"), ["place"]
        )
        return lines.selectExpr("rank AS line_no", *dialect.columns).withColumnsRenamed(
            renames
        )

    population = read_records(exports.POPULATION).select(
        *exports.POPULATION.columns, "series"
    )
    table_dfs = {
        tables.OBSERVATIONS: read_records(exports.OBSERVATIONS).select(
            *exports.OBSERVATIONS.columns
        ),
        tables.REGISTER: read_with_line_numbers(
            exports.CODES, iso3="iso3_code", iso2="iso2_code", country_name="label_en"
        ),
        tables.RULES: read_with_line_numbers(exports.OVERRIDES),
        tables.POPULATION: scatter_years(population),
    }
    for name, df in table_dfs.items():
        df.write.parquet(tables.get_table_path(data_dir, name))


def rebuild_from_folder(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> RebuildResult:
    """Rebuild the warehouse from the CSV files in ``source_dir``, unless any check fails.

    A failed run changes no tables and writes its violations under ``stopped/`` in the warehouse.
    """
    return rebuild_from_folders(spark, [source_dir], warehouse_dir)[0]


def rebuild_from_folders(
    spark: SparkSession,
    source_dirs: Sequence[str],
    warehouse_dir: str,
    names: Sequence[str] | None = None,
) -> list[RebuildResult]:
    """Run one rebuild per directory and publish them in the given order.

    Runs are named by ``names``, which defaults to the directory paths. A rebuild does not read the
    tables it replaces, so several are staged concurrently. Every run that reaches name resolution
    logs and saves its reconciliation report.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    reports = _open_report_store(spark, warehouse_dir)
    with warehouse.release() as release:
        release.create(*model.CORE, *model.MARTS)
    with reports.release() as release:
        release.create(RECONCILIATIONS)
    runs = []
    for batch in batched(
        zip(names or source_dirs, source_dirs), MAX_CONCURRENT_REBUILDS
    ):
        with scratch_scope(spark):
            files = _scan_deliveries(spark, dict(batch))
            attempts = run_concurrently(
                spark, *(partial(_resolve_delivery, files, name) for name, _ in batch)
            )
            run_concurrently(
                spark,
                partial(_save_reports, reports, [a for a in attempts if a.sources]),
                *(partial(_stage_attempt, warehouse, attempt) for attempt in attempts),
            )
        for attempt in attempts:
            if error := attempt.stop:
                runs.append(
                    RebuildResult(
                        attempt.name, error.check, warehouse.current(), error.findings
                    )
                )
            else:
                attempt.release.publish()
                runs.append(RebuildResult(attempt.name, PUBLISHED, warehouse.current()))
    return runs


@dataclass
class _RebuildAttempt:
    name: str
    sources: Sources | None = None
    release: Release | None = None
    stop: CheckFailedError | None = None


def _resolve_delivery(files: Deliveries, name: str) -> _RebuildAttempt:
    attempt = _RebuildAttempt(name)
    try:
        sources = _build_sources(files, name)
        attempt.sources = replace(
            sources, resolution=materialize(star.resolve_names(sources))
        )
        check_unresolved_names(attempt.sources.resolution, strict=True)
    except CheckFailedError as error:
        attempt.stop = error
    return attempt


def _stage_attempt(warehouse: Warehouse, attempt: _RebuildAttempt) -> None:
    try:
        with warehouse.draft() as attempt.release:
            if attempt.stop:
                raise attempt.stop
            load.stage_rebuild(attempt.release, attempt.sources, strict=True)
    except CheckFailedError as error:
        log.warning(
            "%s was not published (%s); see %s",
            attempt.name,
            error.check,
            error.findings,
        )
        attempt.stop = error


def _save_reports(reports: Warehouse, attempts: Sequence[_RebuildAttempt]) -> None:
    def build_report(attempt: _RebuildAttempt) -> DataFrame:
        passed = not attempt.stop or attempt.stop.check != "unresolved"
        details = build_reconciliation_details(attempt.sources.resolution)
        return details.selectExpr("*", f"{passed} AS gate_passed")

    if not attempts:
        return
    report_df = materialize(
        union_with_label(
            {attempt.name: build_report(attempt) for attempt in attempts}, "delivery"
        )
    )
    with reports.release() as release:
        release.upsert(
            RECONCILIATIONS, report_df, replacing=report_df.select("delivery")
        )
    for row in report_df.orderBy("source_name", "delivery", "status").take(
        MAX_LOGGED_REPORT_ROWS
    ):
        log.info(
            "%s: %s %s", row.delivery, row.status, row.source_name or row.name_count
        )


def replay_archive(
    lines: DataFrame,
    warehouse_dir: str,
    lines_per_piece: int = csv_files.LINES_PER_CHUNK,
) -> list[RebuildResult]:
    """Rebuild once per archived delivery, oldest first, each named by its ``snapshot_date``."""
    spark = lines.sparkSession
    with scratch_scope(spark):
        restore_dir = new_scratch_path(spark, "deliveries")
        dates, _ = run_concurrently(
            spark,
            lambda: exports.collect_delivery_dates(lines),
            lambda: csv_files.restore_files(lines, restore_dir, lines_per_piece),
        )
        source_dirs = [f"{restore_dir}/snapshot_date={date}" for date in dates]
        return rebuild_from_folders(
            spark, source_dirs, warehouse_dir, list(map(str, dates))
        )
