"""Read the source Parquet tables from a data directory, using the column names jobs expect."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel import model
from marketpanel.operators.constraints import check_columns
from marketpanel.operators.reshape import (
    canonicalize_headers,
    conform_columns,
    gather_years,
    merge_consistent_years,
)

OBSERVATIONS = "coffee_observations"
REGISTER = "country_codes"
RULES = "country_overrides"
POPULATION = "population_wide"
REVISIONS = "coffee_revisions"
EXPORT_LINES = "export_lines"
STRATEGIES = "ranking_strategies"

LOAD_INPUTS = (OBSERVATIONS, REGISTER, RULES, POPULATION)

REQUIRED_COLUMNS = {
    OBSERVATIONS: (*model.CELL_KEY, "value"),
    REGISTER: ("line_no", "iso3", "country_name"),
    RULES: ("line_no", "source_name", "iso3", "action"),
    POPULATION: ("country_code",),
    REVISIONS: ("revision_id", "published_at", "received_at", *model.CELL_KEY, "value"),
    EXPORT_LINES: ("snapshot_date", "source", "file_no", "line_no", "line_text"),
    STRATEGIES: (
        "strategy_id",
        "w_growth",
        "w_headroom",
        "w_size",
        "w_population",
        "min_population",
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table, raising ``MissingColumnsError`` if a required column is missing.

    For the country register, known header variants are normalized and optional columns may be
    absent.
    """
    df = read_as_stored(spark, data_dir, name)
    if name != REGISTER:
        return check_columns(df, REQUIRED_COLUMNS[name], name)
    df = canonicalize_headers(df, model.REGISTER_HEADERS)
    check_columns(df, REQUIRED_COLUMNS[name], name)
    return conform_columns(df, {"line_no": "bigint", **model.DIM_COUNTRY.columns})


def parse_population_lines(wide_df: DataFrame) -> DataFrame:
    """Convert each row to an ``iso3`` code and a yearly ``series``, truncated to integers."""
    return gather_years(wide_df, ["country_code AS iso3"], "bigint")


def merge_population_lines(wide_df: DataFrame) -> DataFrame:
    """Parse population data into one row per country code, leaving conflicting years empty."""
    return parse_population_lines(
        merge_consistent_years(wide_df, "country_code", "bigint")
    )
