"""Transform the source tables into star schema rows.

Each ``*_candidates`` function returns all candidate rows for a table with a ``reason`` column: null
if the row is accepted, otherwise the first constraint it violates. No row is dropped silently, and
the caller decides whether to quarantine rejected rows or fail the run.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.sql import exprs
from marketpanel.operators.constraints import first_violated_rule
from marketpanel.operators.joins import semi_join, lookup_join
from marketpanel.operators.reshape import (
    convert_units,
    dedupe_first,
    pivot_measures,
    unpivot_years,
)
from marketpanel.operators.resolution import (
    join_country_key,
    build_crosswalk,
    resolve_entities,
)
from marketpanel.schema import Rule

KNOWN_COUNTRY = Rule("unknown_country", "iso3", "is_country IS NOT NULL")
CONSISTENT_POPULATION = Rule("conflicting_values", "population", "variants = 1")


@dataclass(frozen=True)
class Sources:
    """The four inputs of a load. ``population`` has the ``iso3`` and ``series`` of each source row.

    Pass ``resolution`` only to reuse a precomputed name resolution.
    """

    observations: DataFrame
    register: DataFrame
    rules: DataFrame
    population: DataFrame | None = None
    resolution: DataFrame | None = None


def filter_accepted(candidates: DataFrame) -> DataFrame:
    return candidates.filter("reason IS NULL").drop("reason")


def summarise_reported_names(observations: DataFrame) -> DataFrame:
    """Return the row count and year range for each distinct name, including null."""
    return (
        observations.selectExpr("country_name AS source_name", "market_year")
        .groupBy("source_name")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "min(market_year) AS first_year",
                "max(market_year) AS last_year",
            )
        )
    )


def resolve_names(sources: Sources) -> DataFrame:
    """Resolve the reported names, ignoring publisher codes as they differ from the register's."""
    if sources.resolution is not None:
        return sources.resolution
    return resolve_entities(
        summarise_reported_names(sources.observations), sources.register, sources.rules
    )


def aggregate_reported_quantities(observations: DataFrame) -> DataFrame:
    """Pivot the six measures by reported name and year, and convert bags to kilograms.

    This is the only place that conversion happens. Aggregation runs before any join, so lot-level
    records reach downstream steps as one row per name and year.
    """
    valid_observations = observations.filter(
        "country_name IS NOT NULL AND market_year IS NOT NULL"
    )
    pivoted = pivot_measures(
        valid_observations.withColumnRenamed("country_name", "source_name"),
        model.REPORTED.key,
        "attribute_description",
        "value",
        model.MEASURES,
    )
    return convert_units(pivoted, model.MEASURES.values(), model.KG_PER_UNIT)


def validate_register_entries(register: DataFrame) -> DataFrame:
    """Keep the first register row per key and validate it against the dimension's rules."""
    deduplicated = dedupe_first(
        register.filter("iso3 IS NOT NULL"), ["iso3"], "line_no"
    )
    return deduplicated.drop("line_no").withColumn(
        "reason", first_violated_rule(model.DIM_COUNTRY.rules)
    )


def build_country_candidates(register: DataFrame, resolution: DataFrame) -> DataFrame:
    """Return the validated register entry for each resolved country key."""
    return semi_join(
        validate_register_entries(register), build_crosswalk(resolution), "iso3"
    )


def _flag_known_countries(df: DataFrame, countries: DataFrame) -> DataFrame:
    return df.join(countries.selectExpr("iso3", "true AS is_country"), "iso3", "left")


def _validate_flagged_quantities(quantities: DataFrame) -> DataFrame:
    reason = first_violated_rule((KNOWN_COUNTRY, *model.FACT_COFFEE.rules))
    return quantities.withColumn("reason", reason).drop("is_country")


def validate_quantities(quantities: DataFrame, countries: DataFrame) -> DataFrame:
    """Add a rejection ``reason``, checking the key against ``countries`` before the other rules."""
    return _validate_flagged_quantities(_flag_known_countries(quantities, countries))


def aggregate_country_quantities(
    reported: DataFrame, resolution: DataFrame
) -> DataFrame:
    """Sum the measures by country key and year, combining names that share a key."""
    sum_exprs = (f"sum({measure}) AS {measure}" for measure in model.MEASURES.values())
    return (
        join_country_key(reported, resolution)
        .groupBy(*model.FACT_COFFEE.key)
        .agg(*exprs(*sum_exprs))
    )


def build_coffee_candidates(
    reported: DataFrame, resolution: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build candidate rows for the supply and demand fact table, validating after aggregation."""
    return validate_quantities(
        aggregate_country_quantities(reported, resolution), countries
    )


def build_staged_coffee_candidates(
    reported: DataFrame, resolution: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build candidate supply and demand fact rows from staged tables.

    ``reported`` must have one row per name and year. It is shuffled once for the join on name.
    Only rows whose names share a country key are shuffled again and aggregated.
    """
    crosswalk = build_crosswalk(resolution)
    key_flags = crosswalk.groupBy("iso3").agg(F.expr("count(*) > 1 AS is_shared"))
    flagged_crosswalk = lookup_join(
        crosswalk, _flag_known_countries(key_flags, countries), "iso3"
    )
    joined = reported.join(flagged_crosswalk, "source_name")
    group_cols = (*model.FACT_COFFEE.key, "is_country")
    measures = model.MEASURES.values()
    sum_exprs = (f"sum({measure}) AS {measure}" for measure in measures)
    aggregated = joined.filter("is_shared").groupBy(*group_cols).agg(*exprs(*sum_exprs))
    return _validate_flagged_quantities(
        aggregated.union(joined.filter("NOT is_shared").select(*group_cols, *measures))
    )


def build_accepted_coffee_facts(
    sources: Sources, countries: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the fact rows that pass validation, with ``measures`` and the ``countries`` columns.

    To scan the observations only once, each name's rows are collected into an array that passes
    through entity resolution. The array holds at most one entry per valid year.
    """
    year_rule, *measure_rules = model.FACT_COFFEE.rules
    required_measures = list(
        dict.fromkeys([*measures, *(rule.column for rule in measure_rules)])
    )
    series = (
        aggregate_reported_quantities(sources.observations.filter(year_rule.condition))
        .groupBy("source_name")
        .agg(
            F.expr(
                f"collect_list(struct(market_year, {', '.join(required_measures)})) AS series"
            )
        )
    )
    return (
        resolve_entities(series, sources.register, sources.rules)
        .filter("iso3 IS NOT NULL")
        .selectExpr("iso3", "inline(series)")
        .groupBy(*model.FACT_COFFEE.key)
        .agg(*exprs(*(f"sum({measure}) AS {measure}" for measure in required_measures)))
        .filter(first_violated_rule(measure_rules).isNull())
        .select(*model.FACT_COFFEE.key, *measures)
        .join(countries, "iso3")
    )


def _split_unique_and_duplicates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split population rows into those with a unique code and the unpivoted cells of the rest.

    Only duplicated codes can have repeated or conflicting values, so only they are shuffled at cell
    level. Identical cells are deduplicated into one row with a ``copies`` count.
    """
    code_counts = lines.groupBy("iso3").agg(F.expr("count(*) AS lines"))
    unique_lines, duplicate_lines = (
        lookup_join(
            lines, code_counts.filter(predicate).select("iso3"), "iso3", "left_semi"
        )
        for predicate in ("lines = 1", "lines > 1")
    )
    # Rebalance to avoid skew: otherwise all cells of a code are counted in the task that joined it.
    cells = unpivot_years(duplicate_lines.hint("rebalance"), "population")
    return unique_lines, cells.groupBy(*cells.columns).agg(F.expr("count(*) AS copies"))


def build_population_candidates(
    lines: DataFrame, resolution: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build candidate population rows for resolved keys, which excludes aggregates such as 'World'.

    Among identical cells, one is accepted and the rest are marked as duplicates. If a country and
    year has conflicting values, all its cells are rejected.
    """

    def filter_to_resolved_keys(df: DataFrame) -> DataFrame:
        return _flag_known_countries(
            semi_join(df, build_crosswalk(resolution), "iso3"), countries
        )

    key_cols = model.FACT_POPULATION.key
    unique_lines, duplicate_cells = _split_unique_and_duplicates(lines)
    variant_counts = duplicate_cells.groupBy(*key_cols).agg(
        F.expr("count(*) AS variants")
    )
    # Force a sort-merge join: Spark's size estimate ignores the unpivot, so a broadcast is unsafe.
    resolved_counts = filter_to_resolved_keys(variant_counts).hint("merge")
    unique_cells = unpivot_years(
        filter_to_resolved_keys(unique_lines), "population"
    ).selectExpr("*", "1L AS copies", "1L AS variants")
    # Split each accepted cell into one accepted row and one row that counts its duplicates.
    outcome_rows = """inline(array(
        struct(if(reason IS NULL, 1L, copies) AS copies, reason),
        struct(if(reason IS NULL, copies - 1, 0L) AS copies, 'spare_copy' AS reason)))"""
    rules = (KNOWN_COUNTRY, CONSISTENT_POPULATION, *model.FACT_POPULATION.rules)
    return (
        unique_cells.unionByName(
            lookup_join(duplicate_cells, resolved_counts, key_cols)
        )
        .withColumn("reason", first_violated_rule(rules))
        .selectExpr(*key_cols, "population", outcome_rows)
        .filter("copies > 0")
    )


def build_population_series(merged_lines: DataFrame) -> DataFrame:
    """Filter each code's ``series`` to valid populations, without checking that it is a country.

    ``merged_lines`` must have one row per code, with conflicting years already removed.
    """
    is_valid = " AND ".join(rule.condition for rule in model.FACT_POPULATION.rules)
    valid_series = f"map_filter(series, (year, population) -> population IS NOT NULL AND {is_valid})"
    return merged_lines.filter("iso3 IS NOT NULL").withColumn(
        "series", F.expr(valid_series)
    )
