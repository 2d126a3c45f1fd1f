"""Data quality reports: constraint violations, source reconciliation and plausibility checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.measures import is_slip, per_capita, ratio
from marketpanel.functions.sql import exprs, literals
from marketpanel.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    check_rules,
)
from marketpanel.operators.joins import semi_join, union_with_label
from marketpanel.operators.panel import period_gaps
from marketpanel.operators.reshape import filter_attributes, unpivot_years
from marketpanel.operators.resolution import (
    IS_RESOLVED,
    FAILS_RESOLUTION,
    join_country_key,
    build_crosswalk,
)
from marketpanel.plans import star
from marketpanel.plans.star import Sources
from marketpanel.runtime.scratch import materialize
from marketpanel.schema import Table

LOAD_OUTCOMES = (
    "excluded",
    "unresolved",
    "other_attribute",
    "no_year",
    "rejected",
    "loaded",
)

PRODUCTION_COMPONENTS = ("Arabica Production", "Robusta Production", "Other Production")

# Based on ten million tonnes for eight billion people, with a tolerance of one order of magnitude.
EXPECTED_KG_PER_PERSON = 1.25
MAGNITUDE_TOLERANCE = 10


def select_source_keys(
    observations: DataFrame, register: DataFrame, population_long: DataFrame
) -> dict[str, DataFrame]:
    """Return the natural key columns of the three sources, keyed by source name."""
    return {
        "coffee_observations": observations.select(*model.CELL_KEY).toDF(
            "entity", "year", "attribute"
        ),
        "country_codes": register.selectExpr("iso3 AS entity"),
        "population_wide": population_long.selectExpr("iso3 AS entity", "year"),
    }


def find_source_key_violations(
    observations: DataFrame, register: DataFrame, population: DataFrame
) -> DataFrame:
    """Return duplicate and incomplete natural keys in the three sources."""
    # Unique, non-null codes cannot violate the key, so skipping them avoids most of the shuffle.
    flagged = semi_join(population, check_primary_key(population, ["iso3"]), "iso3")
    population_long = unpivot_years(
        flagged.union(population.filter("iso3 IS NULL")), "population"
    )
    keys = select_source_keys(observations, register, population_long)
    violations = {name: check_primary_key(df, df.columns) for name, df in keys.items()}
    return union_with_label(violations, "table_name")


def find_register_violations(register: DataFrame) -> DataFrame:
    """Return country dimension rule violations for all register rows, including unused ones."""
    return check_rules(register, model.DIM_COUNTRY.rules).select(
        "line_no", "rule", "found"
    )


def build_unvalidated_coffee_facts(
    observations: DataFrame, resolution: DataFrame
) -> DataFrame:
    """Build supply and demand fact rows without validating them, adding a ``year`` column."""
    quantities = star.aggregate_country_quantities(
        star.aggregate_reported_quantities(observations), resolution
    )
    return quantities.selectExpr("*", "market_year AS year")


def find_orphaned_facts(
    sources: Sources,
    resolution: DataFrame,
    countries: DataFrame,
    coffee: DataFrame | None = None,
) -> DataFrame:
    """Return the resolved keys in each fact table that are missing from the country dimension.

    Pass ``coffee`` only to reuse a materialized result of :func:`build_unvalidated_coffee_facts`.
    """
    orphans = materialize(check_foreign_key(resolution, countries, "iso3"))
    if coffee is None:
        orphaned_coffee = build_unvalidated_coffee_facts(sources.observations, orphans)
    else:
        orphaned_coffee = semi_join(coffee, orphans, "iso3")
    facts = {
        "fact_coffee": orphaned_coffee,
        "fact_population": unpivot_years(
            semi_join(sources.population, orphans, "iso3"), "people"
        ),
    }
    return (
        union_with_label(facts, "table_name")
        .groupBy("table_name", "iso3")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "min(year) AS first_year",
                "max(year) AS last_year",
            )
        )
    )


def find_out_of_range_facts(
    sources: Sources, resolution: DataFrame, coffee: DataFrame | None = None
) -> DataFrame:
    """Return range rule violations in candidate fact rows, each with its minimum invalid value.

    Pass ``coffee`` only to reuse a materialized result of :func:`build_unvalidated_coffee_facts`.
    """

    def find_violations(df: DataFrame, table: Table) -> DataFrame:
        violations = check_rules(df, table.rules, model.QUANTITY_TYPE)
        return violations.groupBy("iso3", "year", "rule").agg(
            F.expr("min(found) AS found")
        )

    if coffee is None:
        coffee = build_unvalidated_coffee_facts(sources.observations, resolution)
    population_violations = find_violations(
        unpivot_years(sources.population, "population"), model.FACT_POPULATION
    )
    violations_by_table = {
        "fact_coffee": find_violations(coffee, model.FACT_COFFEE),
        "fact_population": semi_join(
            population_violations, build_crosswalk(resolution), "iso3"
        ),
    }
    return union_with_label(violations_by_table, "table_name")


def _sum_attributes_sql(attributes: Sequence[str]) -> str:
    total = (
        f"sum(value) FILTER (WHERE attribute_description IN ({literals(attributes)}))"
    )
    return f"CAST({total} AS {model.QUANTITY_TYPE})"


def row_accounting(
    observations: DataFrame, resolution: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return row counts and kilograms per load outcome. The counts sum to the source row count."""
    rule_columns = {rule.column for rule in model.FACT_COFFEE.rules}
    aggs = {"row_count": "count(*)", "units": "sum(value)"} | {
        measure: _sum_attributes_sql([attribute])
        for attribute, measure in model.MEASURES.items()
        if measure in rule_columns
    }
    is_loaded = f"attribute_description IN ({literals(model.MEASURES)}) AS is_loaded"
    grouped = observations.groupBy(
        *exprs("country_name AS source_name", "market_year", is_loaded)
    )
    by_name = grouped.agg(
        *exprs(*(f"{agg_sql} AS {name}" for name, agg_sql in aggs.items()))
    )
    drop_reason = f"""
        CASE WHEN status = 'excluded' THEN 'excluded'
             WHEN ({IS_RESOLVED}) IS NOT TRUE THEN 'unresolved'
             WHEN is_loaded IS NOT TRUE THEN 'other_attribute'
             WHEN market_year IS NULL THEN 'no_year' END"""
    by_country = (
        by_name.join(
            resolution.select("source_name", "iso3", "status"), "source_name", "left"
        )
        .groupBy(F.expr(f"{drop_reason} AS fate"), "iso3", "market_year")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in aggs)))
    )
    outcomes = star.validate_quantities(by_country, countries).selectExpr(
        "coalesce(fate, if(reason IS NULL, 'loaded', 'rejected')) AS fate",
        "row_count",
        "units",
    )
    zeros = observations.sparkSession.sql(
        f"SELECT explode(array({literals(LOAD_OUTCOMES)})), 0, 0"
    )
    return (
        outcomes.union(zeros)
        .groupBy("fate")
        .agg(
            *exprs(
                "sum(row_count) AS row_count", f"sum(units) * {model.KG_PER_UNIT} AS kg"
            )
        )
    )


def excluded_share(observations: DataFrame, resolution: DataFrame) -> DataFrame:
    """Return yearly consumption by resolution status, and the share excluded or unresolved."""
    conditions = {
        "resolved_kg": IS_RESOLVED,
        "excluded_kg": "status = 'excluded'",
        "unresolved_kg": f"coalesce({FAILS_RESOLUTION}, true)",
    }
    aggs = (
        f"coalesce(sum(units) FILTER (WHERE {condition}), 0) * {model.KG_PER_UNIT} AS {name}"
        for name, condition in conditions.items()
    )
    dropped_kg = "excluded_kg + unresolved_kg"
    return (
        observations.filter("attribute_description = 'Domestic Consumption'")
        .filter(f"market_year BETWEEN {model.FIRST_YEAR} AND {model.LAST_YEAR}")
        .groupBy(F.expr("country_name AS source_name"), "market_year")
        .agg(F.expr("sum(value) AS units"))
        .join(resolution.select("source_name", "status"), "source_name", "left")
        .groupBy("market_year")
        .agg(*exprs(*aggs))
        .withColumn("left_out_share", ratio(dropped_kg, f"resolved_kg + {dropped_kg}"))
    )


def magnitude_check(
    per_capita_df: DataFrame, expected: float = EXPECTED_KG_PER_PERSON
) -> DataFrame:
    """Flag whether each year's per-capita consumption has the expected order of magnitude.

    This catches a unit conversion that was skipped or applied twice. The bounds are compared as
    decimals, so a value exactly on a bound passes.
    """
    is_plausible = (
        f"consumption_kg * {MAGNITUDE_TOLERANCE} >= population * {expected}"
        f" AND consumption_kg <= population * {expected} * {MAGNITUDE_TOLERANCE}"
    )
    aggs = exprs(
        "sum(domestic_consumption_kg) AS consumption_kg",
        "sum(population) AS population",
    )
    return (
        per_capita_df.filter("kg_per_capita IS NOT NULL")
        .groupBy("year")
        .agg(*aggs)
        .withColumn("kg_per_person", per_capita("consumption_kg"))
        .withColumn("is_plausible", F.expr(is_plausible))
    )


def unit_slips(coffee: DataFrame) -> DataFrame:
    """Return years whose consumption is off the country median by about the bag-to-kg factor."""
    # Each array holds at most one entry per valid year. Doubling the median keeps it exact.
    series = (
        "sort_array(collect_list(struct(domestic_consumption_kg AS kg, market_year)))"
    )
    twice_median = "series[(size(series) - 1) div 2].kg + series[size(series) div 2].kg"
    return (
        coffee.filter("domestic_consumption_kg > 0")
        .groupBy("iso3")
        .agg(F.expr(f"{series} AS series"))
        .selectExpr("iso3", "series", f"{twice_median} AS twice_median")
        .selectExpr("iso3", "twice_median", "inline(series)")
        .filter(is_slip("kg * 2", "twice_median", model.SCALE_ERROR_FACTOR))
        .selectExpr(
            "iso3",
            "market_year",
            "kg AS domestic_consumption_kg",
            "double(twice_median) / 2 AS median_kg",
            "double(kg * 2) / double(twice_median) AS ratio",
        )
    )


def foreign_units(observations: DataFrame, resolution: DataFrame) -> DataFrame:
    """Count rows of loaded attributes with an unexpected or null unit, per country and year.

    The load treats every value as thousands of bags, so ``kg`` is what these rows would contribute.
    """
    by_name = (
        filter_attributes(observations, "attribute_description", model.MEASURES)
        .filter(
            f"unit_description IS DISTINCT FROM '{model.UNIT}' AND market_year IS NOT NULL"
        )
        .groupBy(
            F.expr("country_name AS source_name"), "market_year", "unit_description"
        )
        .agg(*exprs("count(*) AS row_count", f"sum(value) * {model.KG_PER_UNIT} AS kg"))
    )
    return (
        join_country_key(by_name, resolution)
        .groupBy("iso3", "market_year", "unit_description")
        .agg(*exprs("sum(row_count) AS row_count", "sum(kg) AS kg"))
    )


def find_component_mismatches(observations: DataFrame) -> DataFrame:
    """Return name-years whose reported production differs from the sum of its components."""
    total = _sum_attributes_sql(["Production"])
    components = _sum_attributes_sql(PRODUCTION_COMPONENTS)
    attributes = ("Production", *PRODUCTION_COMPONENTS)
    return (
        filter_attributes(observations, "attribute_description", attributes)
        .filter("country_name IS NOT NULL AND market_year IS NOT NULL")
        .groupBy("country_name", "market_year")
        .agg(*exprs(f"{total} AS total", f"{components} AS components"))
        .filter("total <> components")
        .selectExpr("*", "total - components AS gap")
    )


def find_supply_imbalances(coffee: DataFrame) -> DataFrame:
    """Return rows where consumption differs from supply minus exports and ending stocks."""
    signs = {
        "beginning_stocks_kg": "+",
        "production_kg": "+",
        "imports_kg": "+",
        "exports_kg": "-",
        "ending_stocks_kg": "-",
    }
    residual = " ".join(
        f"{sign} coalesce({measure}, 0)" for measure, sign in signs.items()
    )
    return coffee.selectExpr(
        "iso3",
        "market_year",
        "domestic_consumption_kg",
        f"{residual} AS residual_kg",
        f"domestic_consumption_kg - ({residual}) AS gap_kg",
        f"{' + '.join(f'int({measure} IS NULL)' for measure in signs)} AS missing_measures",
    ).filter("gap_kg <> 0")


def year_gaps(coffee: DataFrame) -> DataFrame:
    """Return gaps in each country's years, where lag-based growth would span too many years."""
    gaps = period_gaps(coffee, period="market_year")
    return gaps.selectExpr("*", "last_missing - first_missing + 1 AS missing_years")
