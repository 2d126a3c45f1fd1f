"""Getting to know the sources before loading them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.joins import union_with_label
from marketpanel.operators.profiling import profile_columns
from marketpanel.plans import profile
from marketpanel.queries.dataset import Dataset, open_warehouse
from marketpanel.runtime.threads import run_concurrently
from marketpanel.sources.tables import (
    LOAD_INPUTS,
    OBSERVATIONS,
    POPULATION,
    REGISTER,
    read_as_stored,
)

SUSPECTED_ALIAS_PATTERN = "Velmorath|Islands|[(](North|South)[)]"


def profile_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """The sources' sizes and disagreements. The rows behind the latter are stored beside them."""
    sources = Dataset(spark, data_dir).open(OBSERVATIONS, REGISTER, POPULATION)
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.release() as release:
        profile.write_profile(release, *sources)
    return warehouse.read(profile.PROFILE_METRICS)


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the four sources: how full, how varied and over what range."""
    stored = run_concurrently(
        spark, *(partial(read_as_stored, spark, data_dir, name) for name in LOAD_INPUTS)
    )
    return union_with_label(
        dict(zip(LOAD_INPUTS, map(profile_columns, stored))), "table_name"
    )


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attributes and units in use, and which of them the load keeps."""
    return profile.attribute_catalog(Dataset(spark, data_dir).table(OBSERVATIONS))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many countries and country-years each attribute covers."""
    return profile.estimate_coverage(Dataset(spark, data_dir).table(OBSERVATIONS))


def audit_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which country each of the publisher's codes would land on if it were joined to iso2."""
    return profile.audit_country_codes(
        *Dataset(spark, data_dir).open(OBSERVATIONS, REGISTER)
    )


def name_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which names match a label after normalisation alone, and which need a rule."""
    return profile.compute_match_coverage(
        *Dataset(spark, data_dir).open(OBSERVATIONS, REGISTER)
    )


def population_aggregate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population rows that aren't countries, such as regions and income groups."""
    return profile.aggregate_rows(*Dataset(spark, data_dir).open(POPULATION, REGISTER))


def code_set_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes that only the population source or only the register knows."""
    return profile.find_unmatched_codes(
        *Dataset(spark, data_dir).open(POPULATION, REGISTER)
    )


def alias_year_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years of bracketed earlier names beside their plain names, to see how they hand over."""
    return profile.get_alias_year_ranges(Dataset(spark, data_dir).table(OBSERVATIONS))


def name_spans_by_pattern(
    spark: SparkSession, data_dir: str, pattern: str = SUSPECTED_ALIAS_PATTERN
) -> DataFrame:
    """The first and last year of every name that matches a pattern, to check it before mapping."""
    return profile.get_name_year_ranges(
        Dataset(spark, data_dir).table(OBSERVATIONS), pattern
    )


def alias_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The years in which several names feed one country and would be added together."""
    data = Dataset(spark, data_dir)
    return profile.find_alias_overlaps(
        data.coffee_sources.observations, data.resolution
    )
