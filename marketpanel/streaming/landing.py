"""Exactly-once ingestion of observation files from a landing folder into staging tables."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel import model
from marketpanel.functions.sql import exprs
from marketpanel.operators.joins import union_all
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources import csv_files, exports
from marketpanel.sources.warehouse import WarehouseSnapshot, Release
from marketpanel.streaming.sink import StreamJob

_FILE_COLUMNS = {"snapshot_date": "date", "file_no": "bigint", "file_path": "string"}

LANDED_FILES = Table(
    "landing.files",
    {
        **_FILE_COLUMNS,
        "problems": "array<struct<column_name: string, problem: string>>",
    },
)
STAGED_OBSERVATIONS = Table(
    "landing.observations",
    {
        **_FILE_COLUMNS,
        "line_no": "bigint",
        "country_code": "string",
        **model.CELL_COLUMNS,
        "unit_description": "string",
        "value": model.VALUE_TYPE,
    },
    reject_columns={"line_text": "string", **model.REASON_COLUMN},
)
REJECTED_LINES = Table(
    "rejects.refused_files",
    {**_FILE_COLUMNS, "line_no": "bigint", "line_text": "string"},
)

# A file's snapshot date is the last date in its path.
_SNAPSHOT_DATE = (
    r"try_cast(regexp_extract(file_path, r'.*(\d{4}-\d\d-\d\d)', 1) AS date)"
)


def stage_observations(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1_000
) -> StreamJob:
    """Build a streaming job that stages observation files from ``landing_dir``.

    Files must appear atomically, e.g. by rename. Valid lines are appended to
    ``STAGED_OBSERVATIONS`` and malformed lines to its reject table. Files with an invalid header go
    to ``REJECTED_LINES``. ``LANDED_FILES`` records every file. If files arrive in chunks, set
    ``files_per_batch`` to None so that chunks stay in the same micro-batch as their header.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    reader = spark.readStream.options(**options)
    return StreamJob(
        "stage_observations",
        csv_files.scan_text(reader, landing_dir),
        [LANDED_FILES, STAGED_OBSERVATIONS, REJECTED_LINES],
        _stage_batch,
        capture=csv_files.number_lines,
    )


def _stage_batch(release: Release, lines: DataFrame) -> None:
    batch_exports = exports.Exports(
        lines.selectExpr("*", f"'{exports.OBSERVATIONS.source}' AS source")
    )
    file_key_exprs = (
        f"{_SNAPSHOT_DATE} AS snapshot_date",
        f"{csv_files.FILE_NO} AS file_no",
    )
    files_df = materialize(
        batch_exports.files().selectExpr("file_path", "problems", *file_key_exprs)
    )
    rejected_df = lines.join(files_df.filter("size(problems) > 0"), "file_path")
    parsed_df = batch_exports.parse(exports.OBSERVATIONS).join(files_df, "file_path")
    run_concurrently(
        release.spark,
        lambda: release.append(LANDED_FILES, files_df),
        lambda: release.append(REJECTED_LINES, rejected_df),
        lambda: release.append(STAGED_OBSERVATIONS, parsed_df),
    )


def build_landing_report(snapshot: WarehouseSnapshot) -> DataFrame:
    """Report each file's acceptance, valid and malformed line counts, and sum of valid values."""
    file_key = ["snapshot_date", "file_no"]
    files_df = snapshot.read(LANDED_FILES).selectExpr(
        *file_key, "size(problems) = 0 AS is_accepted"
    )
    lines_df = snapshot.read_with_rejects(STAGED_OBSERVATIONS).selectExpr(
        *file_key, "reason IS NULL AS is_sound", "value"
    )
    return (
        union_all([files_df, lines_df])
        .groupBy(*file_key)
        .agg(
            *exprs(
                "every(is_accepted) AS is_accepted",
                "count_if(is_sound) AS record_count",
                "count_if(NOT is_sound) AS malformed_count",
                f"CAST(sum(value) FILTER (WHERE is_sound) AS {model.QUANTITY_TYPE}) AS value_sum",
            )
        )
    )
