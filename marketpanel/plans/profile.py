"""Pre-load data profiling: source statistics and join key mismatches between sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.sql import exprs, literals
from marketpanel.operators.joins import key_difference, union_all, anti_join
from marketpanel.operators.profiling import estimate_distinct
from marketpanel.operators.resolution import join_country_key, match_labels
from marketpanel.plans import star
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources.warehouse import Release

PROFILE_METRICS = Table("reports.profile", {"metric": "string", "figure": "bigint"})
WRONG_CODE_MATCHES = Table(
    "reports.wrong_code_matches",
    {
        "country_code": "string",
        "country_name": "string",
        "line_no": "bigint",
        "label_en": "string",
    },
)
MISSED_NAMES = Table(
    "reports.missed_names", {"source_name": "string", "match_key": "string"}
)
AGGREGATE_ROWS = Table(
    "reports.aggregate_rows", {"country_name": "string", "country_code": "string"}
)


def attribute_catalog(observations: DataFrame) -> DataFrame:
    """Return the row count, name count, year range and load flag per attribute and unit."""
    is_loaded = f"(attribute_description IN ({literals(model.MEASURES)})) IS TRUE"
    return observations.groupBy("attribute_description", "unit_description").agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT country_name) AS name_count",
            "min(market_year) AS first_year",
            "max(market_year) AS last_year",
            f"{is_loaded} AS is_loaded",
        )
    )


def estimate_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct names and name-years per attribute. Only sketches are shuffled."""
    return observations.groupBy("attribute_description").agg(
        F.expr("count(*) AS row_count"),
        estimate_distinct("country_name").alias("name_estimate"),
        estimate_distinct("country_name", "market_year").alias("name_year_estimate"),
    )


def audit_country_codes(observations: DataFrame, register: DataFrame) -> DataFrame:
    """Join each distinct (code, name) pair to the register on iso2 and flag matching names."""
    iso2_lookup = register.selectExpr(
        "iso2 AS country_code", "line_no", "country_name AS label_en"
    )
    return (
        observations.select("country_code", "country_name")
        .distinct()
        .join(iso2_lookup, "country_code", "left")
        .selectExpr(
            "*", "(lower(country_name) = lower(label_en)) IS TRUE AS is_correct"
        )
    )


def compute_match_coverage(observations: DataFrame, register: DataFrame) -> DataFrame:
    """Flag whether each source name matches a register label after normalisation alone."""
    names = observations.selectExpr("country_name AS source_name").dropna().distinct()
    return match_labels(names, register).select("source_name", "match_key", "is_hit")


def aggregate_rows(population: DataFrame, register: DataFrame) -> DataFrame:
    """Return the wide population table's non-country rows, such as income groups."""
    country_codes = register.selectExpr("iso3 AS country_code")
    return anti_join(population, country_codes, "country_code").select(
        *AGGREGATE_ROWS.columns
    )


def find_unmatched_codes(population: DataFrame, register: DataFrame) -> DataFrame:
    """Return codes found in either the wide population table or the register, but not both."""
    codes_by_source = {
        "population_only": population.selectExpr("country_code AS code"),
        "register_only": register.selectExpr("iso3 AS code"),
    }
    return key_difference(codes_by_source, "code")


def get_alias_year_ranges(observations: DataFrame) -> DataFrame:
    """Return the year ranges of qualified names, such as "X (North)", and their base names."""
    names = materialize(star.summarise_reported_names(observations))
    stemmed = names.selectExpr("*", "substring_index(source_name, ' (', 1) AS stem")
    aliases = stemmed.filter("stem <> source_name")
    base_names = stemmed.filter("stem = source_name").join(
        aliases.select("stem").distinct(), "stem"
    )
    return aliases.unionByName(base_names).selectExpr(
        "source_name AS country_name", "stem", "first_year", "last_year", "row_count"
    )


def get_name_year_ranges(observations: DataFrame, pattern: str) -> DataFrame:
    """Return the year range of each name that contains a match for the regex ``pattern``."""
    matching = observations.filter(F.col("country_name").rlike(pattern))
    return star.summarise_reported_names(matching).selectExpr(
        "source_name AS country_name", "first_year", "last_year"
    )


def find_alias_overlaps(observations: DataFrame, resolution: DataFrame) -> DataFrame:
    """Return country-years reported under multiple source names, which the load sums."""
    name_years = (
        observations.filter("market_year IS NOT NULL")
        .groupBy(F.expr("country_name AS source_name"), "market_year")
        .count()
    )
    return (
        join_country_key(name_years, resolution)
        .groupBy("iso3", "market_year")
        .agg(
            *exprs(
                "count(*) AS name_count",
                "min(source_name) AS first_name",
                "max(source_name) AS last_name",
                "sum(count) AS row_count",
            )
        )
        .filter("name_count > 1")
    )


def write_profile(
    release: Release,
    observations: DataFrame,
    register: DataFrame,
    population: DataFrame,
) -> None:
    """Write the profile metrics and the three reports of rows that need review.

    Observations are scanned once and aggregated to one row per name, code, attribute and unit.
    """
    group_cols = (
        "country_code",
        "country_name",
        "attribute_description",
        "unit_description",
    )
    aggs = (
        "count(*) AS rows",
        "min(market_year) AS first_year",
        "max(market_year) AS last_year",
    )
    summary = materialize(observations.groupBy(*group_cols).agg(*exprs(*aggs)))
    audit, coverage, _ = run_concurrently(
        release.spark,
        lambda: materialize(audit_country_codes(summary, register)),
        lambda: materialize(compute_match_coverage(summary, register)),
        lambda: release.replace(AGGREGATE_ROWS, aggregate_rows(population, register)),
    )
    pairs = audit.groupBy("country_code", "country_name").agg(
        F.expr("any(is_correct) is_correct")
    )
    metric_dfs = [
        summary.selectExpr(
            "coalesce(sum(rows), 0) AS observation_rows",
            "count(DISTINCT unit_description) AS units",
            "count(DISTINCT attribute_description) AS attributes",
            "min(first_year) AS first_year",
            "max(last_year) AS last_year",
        ),
        population.selectExpr("count(*) AS population_rows"),
        register.selectExpr("count(*) AS code_rows"),
        pairs.selectExpr(
            "count(*) AS code_pairs", "count_if(is_correct) AS code_pairs_correct"
        ),
        coverage.selectExpr("count(*) AS names", "count_if(is_hit) AS name_hits"),
        release.read(AGGREGATE_ROWS).selectExpr("count(*) AS aggregate_rows"),
    ]
    metrics = union_all(df.unpivot([], None, "metric", "figure") for df in metric_dfs)
    run_concurrently(
        release.spark,
        lambda: release.replace(PROFILE_METRICS, metrics),
        lambda: release.replace(WRONG_CODE_MATCHES, audit.filter("NOT is_correct")),
        lambda: release.replace(MISSED_NAMES, coverage.filter("NOT is_hit")),
    )
