"""Data quality suite for a load, which stores violations and a pass/fail result per check."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.sql import exprs, literals
from marketpanel.operators.joins import semi_join, union_with_label, union_all
from marketpanel.operators.reshape import unpivot_years
from marketpanel.operators.resolution import (
    join_country_key,
    build_crosswalk,
    check_unresolved_names,
)
from marketpanel.plans import profile, quality, star
from marketpanel.plans.star import Sources
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources.warehouse import Release

VERDICTS = Table(
    "reports.verdicts",
    {
        "check_name": "string",
        "checked_count": "bigint",
        "failed_count": "bigint",
        "passed": "boolean",
    },
)
VIOLATIONS = Table(
    "reports.violations",
    {"check_name": "string", "unit": "string", "evidence": "string"},
)


@dataclass(frozen=True)
class Assertion:
    """The violations and checked counts of one data quality check.

    Attributes:
        unit: Key columns that identify a checked unit.
        tally: Rows whose ``checked`` column sums to the number of distinct units checked.
        violations: Failing rows. The same unit may appear more than once.
    """

    unit: Sequence[str]
    tally: DataFrame
    violations: DataFrame


def _select_checked_counts(df: DataFrame, count_expr: str = "1") -> DataFrame:
    return df.selectExpr(f"bigint({count_expr}) AS checked")


def build_load_assertions(
    sources: Sources, countries: DataFrame, per_capita_df: DataFrame
) -> dict[str, Assertion]:
    """Build the seven checks covering names, keys, fields, ranges, overlaps and magnitude.

    There are about as many units as source rows, too many to shuffle just for a distinct count.
    The checks already list every duplicate key, so distinct counts are derived as total rows minus
    the extra duplicates.
    """
    observations = sources.observations
    register = sources.register
    names, yearly_magnitudes, key_violations = run_concurrently(
        observations.sparkSession,
        lambda: materialize(star.resolve_names(sources)),
        lambda: materialize(quality.magnitude_check(per_capita_df)),
        lambda: materialize(
            quality.find_source_key_violations(
                observations, register, sources.population
            )
        ),
    )
    population_keys = unpivot_years(sources.population, "population").select(
        "iso3", "year"
    )
    checked_cols = ("iso3", "year", *(rule.column for rule in model.FACT_COFFEE.rules))
    coffee, population_row_counts, overlaps = run_concurrently(
        observations.sparkSession,
        lambda: materialize(
            quality.build_unvalidated_coffee_facts(observations, names).select(
                *checked_cols
            )
        ),
        lambda: materialize(
            semi_join(
                population_keys.groupBy("iso3").count(), build_crosswalk(names), "iso3"
            )
        ),
        lambda: materialize(profile.find_alias_overlaps(observations, names)),
    )
    keys = union_with_label(
        quality.select_source_keys(observations, register, population_keys),
        "table_name",
    )
    duplicate_population_keys = semi_join(
        key_violations.filter("table_name = 'population_wide'").withColumnRenamed(
            "entity", "iso3"
        ),
        population_row_counts,
        "iso3",
    )
    name_years = observations.selectExpr(
        "country_name AS source_name", "market_year"
    ).dropna()
    years_per_name = join_country_key(
        name_years.distinct().groupBy("source_name").count(), names
    )
    return {
        "unresolved_names_gate": Assertion(
            ["source_name"],
            _select_checked_counts(names),
            check_unresolved_names(names),
        ),
        "check_primary_keys": Assertion(
            keys.columns,
            _select_checked_counts(keys).union(
                _select_checked_counts(key_violations, "1 - row_count")
            ),
            key_violations,
        ),
        "check_required_fields": Assertion(
            ["line_no"],
            _select_checked_counts(register.select("line_no").distinct()),
            quality.find_register_violations(register),
        ),
        "check_foreign_keys": Assertion(
            ["table_name", "iso3"],
            _select_checked_counts(coffee.select("iso3").distinct()).union(
                _select_checked_counts(population_row_counts)
            ),
            quality.find_orphaned_facts(sources, names, countries, coffee),
        ),
        "check_value_ranges": Assertion(
            ["table_name", "iso3", "year"],
            _select_checked_counts(coffee)
            .union(_select_checked_counts(population_row_counts, "count"))
            .union(_select_checked_counts(duplicate_population_keys, "1 - row_count")),
            quality.find_out_of_range_facts(sources, names, coffee),
        ),
        "alias_overlap_check": Assertion(
            ["market_year", "iso3"],
            _select_checked_counts(years_per_name, "count").union(
                _select_checked_counts(overlaps, "1 - name_count")
            ),
            overlaps,
        ),
        "magnitude_check": Assertion(
            ["year"],
            _select_checked_counts(yearly_magnitudes),
            yearly_magnitudes.filter("NOT is_plausible"),
        ),
    }


def run_assertions(release: Release, assertions: Mapping[str, Assertion]) -> None:
    """Write every violation as JSON, along with a pass/fail result for each check."""

    def serialize_violations(assertion: Assertion) -> DataFrame:
        unit = F.to_json(F.struct(*assertion.unit)).alias("unit")
        return assertion.violations.select(
            unit, F.expr("to_json(struct(*)) AS evidence")
        )

    violations = union_with_label(
        {name: serialize_violations(check) for name, check in assertions.items()},
        "check_name",
    )
    release.replace(VIOLATIONS, violations)
    count_dfs = [
        release.spark.sql(
            f"SELECT explode(array({literals(assertions)})) check_name, 0L checked"
        ),
        union_with_label(
            {name: check.tally for name, check in assertions.items()}, "check_name"
        ),
        release.read(VIOLATIONS)
        .selectExpr("check_name", "unit", "true AS failed")
        .distinct(),
    ]
    count_exprs = exprs(
        "sum(checked) AS checked_count", "count_if(failed) AS failed_count"
    )
    results = union_all(count_dfs).groupBy("check_name").agg(*count_exprs)
    release.replace(VERDICTS, results.selectExpr("*", "failed_count = 0 AS passed"))
