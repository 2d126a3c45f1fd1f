"""Warehouse load stages: create the schema, load the core tables and build the marts.

Each stage writes into a release, so it can be published alone or together with the others.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.operators import constraints
from marketpanel.operators.joins import union_with_label
from marketpanel.operators.reshape import conform_columns
from marketpanel.operators.resolution import FAILS_RESOLUTION, check_unresolved_names
from marketpanel.plans import marts, star
from marketpanel.plans.star import Sources
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources.database import Database
from marketpanel.sources.warehouse import WarehouseSnapshot, Release, Warehouse

FACTS = (model.FACT_COFFEE, model.FACT_POPULATION)

# Release metadata key: whether the marts have been built since the star schema was last loaded.
MARTS_FOLLOW_LOAD = "marts_follow_load"

CONTROL_COLUMNS = {
    model.FACT_COFFEE: "domestic_consumption_kg",
    model.FACT_POPULATION: "population",
}

HEADLINE_COLUMNS = {
    model.CONSUMPTION_PER_CAPITA: "kg_per_capita",
    model.MARKET_GROWTH: "cagr_5y",
    model.MARKET_SCORECARD: "market_size_kg",
    model.GLOBAL_TREND: "world_consumption_kg",
    model.PER_CAPITA_GROWTH: "per_capita_growth_5y",
}


def rebuild(warehouse: Warehouse, sources: Sources, strict: bool = False) -> None:
    """Replace the star schema and the marts in one release.

    Unresolved names and rejected rows go to the ``rejects`` layer. With ``strict`` they raise
    ``CheckFailedError`` instead, leaving the previously published tables unchanged.
    """
    with warehouse.release() as release:
        stage_rebuild(release, sources, strict)


def stage_rebuild(release: Release, sources: Sources, strict: bool) -> None:
    create_schema(release)
    load_core(release, sources, strict)
    run_concurrently(
        release.spark, lambda: audit_core(release), lambda: build_marts(release)
    )


def create_schema(release: Release) -> None:
    """Recreate the staging, core and marts layers with typed, empty tables."""
    release.truncate(*model.STAGING, *model.CORE, *model.MARTS)


def with_resolution_reject_reason(resolution: DataFrame) -> DataFrame:
    """Add a reject ``reason`` to names that failed resolution, so they are quarantined on write."""
    return resolution.withColumn(
        "reason", F.expr(f"if({FAILS_RESOLUTION}, status, NULL)")
    )


def load_core(
    release: Release,
    sources: Sources,
    strict: bool = False,
    facts: Sequence[Table] = FACTS,
) -> None:
    """Replace the dimension, then the given fact tables, quarantining rejected rows with reasons.

    Resolved names and their quantities are kept in the staging layer, so that revisions can be
    merged later without rereading the observations. Any existing fact table that is not replaced
    must still satisfy its foreign key to the new dimension.
    """

    def load_countries() -> None:
        release.replace(
            model.NAMES, with_resolution_reject_reason(star.resolve_names(sources))
        )
        check_unresolved_names(release.read(model.NAMES.rejects), strict)
        candidates = star.build_country_candidates(
            sources.register, release.read(model.NAMES)
        )
        release.replace(model.DIM_COUNTRY, candidates)

    def stage_quantities() -> None:
        if model.FACT_COFFEE in facts:
            release.replace(
                model.REPORTED, star.aggregate_reported_quantities(sources.observations)
            )
            release.truncate(model.APPLIED_REVISIONS, model.YEAR_TALLIES)

    def load_fact(fact: Table) -> None:
        names = release.read(model.NAMES)
        countries = release.read(model.DIM_COUNTRY)
        if fact is model.FACT_COFFEE:
            reported = release.read(model.REPORTED)
            candidates = star.build_staged_coffee_candidates(reported, names, countries)
        else:
            candidates = star.build_population_candidates(
                sources.population, names, countries
            )
        release.replace(fact, candidates)

    release.notes[MARTS_FOLLOW_LOAD] = False
    run_concurrently(release.spark, load_countries, stage_quantities)
    run_concurrently(release.spark, *(partial(load_fact, fact) for fact in facts))
    if strict:
        constraints.enforce(
            "constraint", read_rejected_rows(release, (model.DIM_COUNTRY, *facts))
        )
    for fact_table in FACTS:
        if fact_table not in facts and release.has(fact_table):
            constraints.enforce("constraint", _find_orphaned_keys(release, fact_table))


def _find_orphaned_keys(snapshot: WarehouseSnapshot, fact: Table) -> DataFrame:
    keys = snapshot.read(fact).select("iso3").distinct()
    orphans = constraints.check_foreign_key(keys, snapshot.read(fact.parent), "iso3")
    return orphans.selectExpr("iso3", f"'{star.KNOWN_COUNTRY.name}' AS problem")


def read_rejected_rows(
    snapshot: WarehouseSnapshot, tables: Sequence[Table] = model.CORE
) -> DataFrame:
    """Return each rejected row's key and ``reason``, with the ``candidate`` record as JSON."""

    def read_rejects(table: Table) -> DataFrame:
        _, *year_cols = table.key
        return snapshot.read(table.rejects).selectExpr(
            "iso3",
            f"int({year_cols[0] if year_cols else 'NULL'}) AS year",
            "reason",
            "copies" if "copies" in table.reject_columns else "1L AS copies",
            f"to_json(struct({', '.join(table.columns)})) AS candidate",
        )

    return union_with_label(
        {table.short_name: read_rejects(table) for table in tables}, "table_name"
    )


def audit_core(snapshot: WarehouseSnapshot) -> None:
    """Validate the written star schema's primary key, foreign key and check constraints.

    A single pass over all three tables finds the countries with violations. Only their rows are
    then sorted by key to classify each violation.
    """
    invalid_countries = materialize(
        _find_countries_with_violations(snapshot).toDF("faulty")
    )
    if invalid_countries.isEmpty():
        return

    def evaluate_rules(table: Table) -> DataFrame:
        rule_exprs = ", ".join(
            f"if(NOT ({r.condition}), '{r.name}', NULL)" for r in table.rules
        )
        df = snapshot.read(table).join(
            invalid_countries, F.expr("iso3 <=> faulty"), "left_semi"
        )
        return df.selectExpr(
            "iso3",
            f"{table.key[-1] if table.parent else 0} AS year",
            f"array_compact(array({rule_exprs})) AS broken",
        )

    dim_first_window = "PARTITION BY iso3 ORDER BY table_name, year"
    is_dim_row = f"table_name = '{model.DIM_COUNTRY.name}'"
    violations_expr = """broken || array_compact(array(
        CASE WHEN iso3 IS NULL OR year IS NULL THEN 'null_key' WHEN copies > 1 THEN 'repeated' END,
        if(iso3 IS NOT NULL AND NOT is_known, 'unknown_country', NULL)))"""
    violations = (
        union_with_label(
            {table.name: evaluate_rules(table) for table in model.CORE}, "table_name"
        )
        .groupBy("table_name", "iso3", "year", "broken")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({dim_first_window} RANGE CURRENT ROW) AS copies",
            f"any({is_dim_row}) OVER ({dim_first_window}) AS is_known",
        )
        .selectExpr("table_name", "iso3", f"explode({violations_expr}) AS problem")
    )
    constraints.enforce("constraint", violations)


def _find_countries_with_violations(snapshot: WarehouseSnapshot) -> DataFrame:
    """Find each ``iso3``, including null, with a primary key, foreign key or check violation.

    Each country's years are aggregated into bitmaps, one bit per year, before the shuffle. Fewer
    set bits than rows indicates a duplicate year.
    """

    def flag_invalid_rows(table: Table) -> DataFrame:
        violation_exprs = [f"{name} IS NULL" for name in table.key]
        violation_exprs += [f"NOT ({rule.condition})" for rule in table.rules]
        return snapshot.read(table).selectExpr(
            "iso3",
            f"{table.key[-1] if table.parent else 0} AS year",
            f"{' OR '.join(violation_exprs)} AS is_faulty",
        )

    has_duplicates = "count(*) > bit_count(bit_or(shiftleft(1L, year & 63)))"
    is_known = f"any(table_name = '{model.DIM_COUNTRY.name}') AS is_known"
    return (
        union_with_label(
            {table.name: flag_invalid_rows(table) for table in model.CORE}, "table_name"
        )
        .groupBy("table_name", "iso3", F.shiftright("year", 6))
        .agg(F.expr(f"any(is_faulty) OR {has_duplicates} AS is_faulty"))
        .groupBy("iso3")
        .agg(F.expr("any(is_faulty) AS is_faulty"), F.expr(is_known))
        .filter("is_faulty OR NOT is_known")
        .select("iso3")
    )


def build_marts(release: Release) -> None:
    """Replace the five marts, reading only the stored star schema and upstream marts."""
    release.notes[MARTS_FOLLOW_LOAD] = True
    release.truncate(model.PENDING_KEYS)
    coffee = release.read(model.FACT_COFFEE)

    def build_per_capita_marts() -> None:
        countries = release.read(model.DIM_COUNTRY)
        population = release.read(model.FACT_POPULATION)
        per_capita_df = marts.consumption_per_capita(
            coffee.join(countries, "iso3"), population
        )
        release.replace(model.CONSUMPTION_PER_CAPITA, per_capita_df)
        build_country_marts(release, release.read(model.CONSUMPTION_PER_CAPITA))

    run_concurrently(
        release.spark,
        build_per_capita_marts,
        lambda: release.replace(model.MARKET_GROWTH, marts.market_growth(coffee)),
        lambda: release.replace(model.GLOBAL_TREND, marts.global_trend(coffee)),
    )


def build_country_marts(release: Release, per_capita_df: DataFrame) -> None:
    """Replace the two marts with one row per country, which are the only inputs to rankings."""
    latest_metrics = materialize(marts.get_latest_metrics(per_capita_df))
    run_concurrently(
        release.spark,
        lambda: release.replace(
            model.MARKET_SCORECARD, marts.market_scorecard(latest_metrics)
        ),
        lambda: release.replace(
            model.PER_CAPITA_GROWTH, marts.per_capita_growth(latest_metrics)
        ),
    )


def get_row_counts(snapshot: WarehouseSnapshot) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each core table and mart."""
    return constraints.table_counts(
        {t.name: snapshot.read(t) for t in (*model.CORE, *model.MARTS)}
    )


def compute_control_totals(snapshot: WarehouseSnapshot) -> DataFrame:
    """Compute each core table's row count, country count and control total, to reconcile copies."""
    totals = {
        table.short_name: snapshot.read(table).selectExpr(
            "count(*) AS row_count",
            "count(DISTINCT iso3) AS country_count",
            f"sum(CAST({CONTROL_COLUMNS.get(table, 'NULL')} AS {model.QUANTITY_TYPE})) AS control_total",
        )
        for table in model.CORE
    }
    return union_with_label(totals, "table_name")


def summarise_marts(snapshot: WarehouseSnapshot) -> DataFrame:
    """Return each mart's row count and the non-null count, min and max of its main metric."""
    summaries = {
        mart.short_name: snapshot.read(mart).selectExpr(
            "count(*) AS row_count",
            f"count({column}) AS filled_count",
            f"double(min({column})) AS lowest",
            f"double(max({column})) AS highest",
        )
        for mart, column in HEADLINE_COLUMNS.items()
    }
    return union_with_label(summaries, "mart")


def copy_to_database(
    snapshot: WarehouseSnapshot, database: Database, tables: Sequence[Table]
) -> None:
    """Overwrite tables in a relational database with the warehouse data, in one transaction."""
    database.replace_tables({table: snapshot.read(table) for table in tables})


def query_database_control_totals(database: Database) -> DataFrame:
    """Run the :func:`compute_control_totals` aggregations in the database, on its star schema."""

    def query_totals(table: Table) -> DataFrame:
        total_sql = (
            f', sum("{CONTROL_COLUMNS[table]}") AS "control_total"'
            if table.parent
            else ""
        )
        counts_sql = (
            'count(*) AS "row_count", count(DISTINCT "iso3") AS "country_count"'
        )
        totals = database.query(
            f"SELECT {counts_sql}{total_sql} FROM {table.short_name}"
        )
        schema = {
            "row_count": "bigint",
            "country_count": "bigint",
            "control_total": model.QUANTITY_TYPE,
        }
        return conform_columns(totals, schema)

    return union_with_label(
        {table.short_name: query_totals(table) for table in model.CORE}, "table_name"
    )
