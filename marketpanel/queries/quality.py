"""Data quality checks on the source tables and on the rows a load would produce."""

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.constraints import enforce
from marketpanel.plans import assertions, quality
from marketpanel.queries.dataset import Dataset, open_warehouse
from marketpanel.sources.tables import (
    OBSERVATIONS,
    POPULATION,
    REGISTER,
    parse_population_lines,
)


def run_assertion_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the seven load assertions, store all violations, and return each pass/fail result.

    With ``strict``, a failed check raises ``CheckFailedError`` after all results are stored.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.release() as release:
        suite = assertions.build_load_assertions(
            dataset.sources, dataset.countries, dataset.per_person
        )
        assertions.run_assertions(release, suite)
    results_df = warehouse.read(assertions.VERDICTS)
    if strict:
        enforce("assertions", results_df.filter("NOT passed"))
    return results_df


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and incomplete natural keys in the three sources."""
    observations_df, register_df, wide_population_df = Dataset(spark, data_dir).open(
        OBSERVATIONS, REGISTER, POPULATION
    )
    return quality.find_source_key_violations(
        observations_df, register_df, parse_population_lines(wide_population_df)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys with no matching row in the country dimension."""
    dataset = Dataset(spark, data_dir)
    return quality.find_orphaned_facts(
        dataset.sources, dataset.resolution, dataset.countries
    )


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return register rows the dimension would reject for a missing field or an overlong code."""
    return quality.find_register_violations(Dataset(spark, data_dir).table(REGISTER))


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate fact rows with an out-of-range year or a negative quantity."""
    dataset = Dataset(spark, data_dir)
    return quality.find_out_of_range_facts(dataset.sources, dataset.resolution)


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile observations with their load outcomes to verify none are silently dropped."""
    dataset = Dataset(spark, data_dir)
    return quality.row_accounting(
        dataset.coffee_sources.observations, dataset.resolution, dataset.countries
    )


def excluded_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each year's global total lost to excluded and unresolved names."""
    dataset = Dataset(spark, data_dir)
    return quality.excluded_share(
        dataset.coffee_sources.observations, dataset.resolution
    )


def magnitude_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each year's global consumption has the expected order of magnitude."""
    return quality.magnitude_check(Dataset(spark, data_dir).per_person)


def unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return isolated country-years whose consumption looks off by the bag-to-kg factor of 60."""
    return quality.unit_slips(Dataset(spark, data_dir).consumption)


def foreign_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return country-years converted as bags although their source rows specify another unit."""
    dataset = Dataset(spark, data_dir)
    return quality.foreign_units(
        dataset.coffee_sources.observations, dataset.resolution
    )


def component_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where reported production differs from the sum of its components."""
    return quality.find_component_mismatches(
        Dataset(spark, data_dir).table(OBSERVATIONS)
    )


def supply_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows where reported consumption differs from supply minus exports and closing stocks."""
    return quality.find_supply_imbalances(Dataset(spark, data_dir).coffee)


def year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each country's annual time series."""
    return quality.year_gaps(Dataset(spark, data_dir).consumption)
