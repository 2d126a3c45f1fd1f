"""Jobs that read and validate the archived CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.reshape import unpivot_years
from marketpanel.operators.resolution import get_effective_rules
from marketpanel.plans import snapshots
from marketpanel.queries.dataset import Dataset
from marketpanel.sources import exports


def canonical_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header fields with their canonical names."""
    return Dataset(spark, data_dir).exports.headers()


def check_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing sources, missing required columns and duplicate columns in each delivery."""
    return Dataset(spark, data_dir).exports.column_problems()


def malformed_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with invalid quoting, too many fields or an invalid number."""
    return exports.find_malformed_lines(
        *map(Dataset(spark, data_dir).exports.parse, exports.DIALECTS)
    )


def _read_export_records(
    spark: SparkSession, data_dir: str, dialect: exports.Dialect
) -> DataFrame:
    return exports.records(Dataset(spark, data_dir).exports.parse(dialect))


def read_observation_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the comma-separated observation files into typed rows, matching columns by header."""
    return _read_export_records(spark, data_dir, exports.OBSERVATIONS)


def read_code_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the semicolon-separated register files, regardless of header style."""
    return _read_export_records(spark, data_dir, exports.CODES)


def read_population_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the wide population files, skipping the preamble, and unpivot the non-empty years."""
    return unpivot_years(
        _read_export_records(spark, data_dir, exports.POPULATION), "population"
    ).select(
        "snapshot_date",
        "file_no",
        "line_no",
        "year",
        "country_name",
        "country_code",
        "population",
    )


def read_override_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective mapping or exclusion rule for each name in each delivery."""
    rules = _read_export_records(spark, data_dir, exports.OVERRIDES).selectExpr(
        "snapshot_date",
        "source_name",
        "action",
        "iso3",
        "note",
        "struct(file_no, line_no) line_no",
    )
    return get_effective_rules(rules, within=["snapshot_date"]).drop("line_no")


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells the publisher added, removed or revised between consecutive deliveries."""
    return snapshots.diff_snapshots(read_observation_exports(spark, data_dir))
