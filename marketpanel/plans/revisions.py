"""Incrementally merge publisher revisions into the warehouse, matching a full rebuild.

A revision restates one cell, identified by name, year and attribute. The staging layer stores the
reported quantities per name and the latest revision per cell, so a merge recomputes only the
affected country-years. Merges are idempotent and can run in any order.
"""

from pyspark.sql import DataFrame

from marketpanel import model
from marketpanel.functions.sql import exprs, literals
from marketpanel.operators.joins import (
    semi_join,
    union_with_label,
    union_all,
    anti_join,
)
from marketpanel.operators.reshape import dedupe_last
from marketpanel.operators.resolution import (
    join_country_key,
    build_crosswalk,
    resolve_entities,
)
from marketpanel.plans import load, marts, star
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources.warehouse import Release, Warehouse, collect_partitions

HAS_CELL_KEY = " AND ".join(f"{column} IS NOT NULL" for column in model.CELL_KEY)
REVISION_ORDER = "struct(published_at, revision_id)"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest published revision per cell, breaking ties by highest revision ID."""
    valid_revisions = revisions.filter(HAS_CELL_KEY).select(
        *model.APPLIED_REVISIONS.columns
    )
    return dedupe_last(valid_revisions, model.CELL_KEY, REVISION_ORDER)


def apply_revisions(reported: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Return the reported quantities with the revised cells upserted.

    A null revision becomes 0, like any blank observation, so it also overrides the earlier value.
    """
    layers = union_with_label(
        {
            "first": reported,
            "revised": star.aggregate_reported_quantities(latest_revisions),
        },
        "layer",
    )
    measures = (
        f"max_by({measure}, layer = 'revised') FILTER (WHERE {measure} IS NOT NULL) AS {measure}"
        for measure in model.MEASURES.values()
    )
    return layers.groupBy(*model.REPORTED.key).agg(*exprs(*measures))


def preview_revised_facts(
    sources: star.Sources, revisions: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return the supply and demand facts with revisions applied, without writing anything."""
    latest_revisions = get_latest_revisions(revisions)
    names = sources.observations.select("country_name").union(
        latest_revisions.select("country_name")
    )
    resolution = resolve_entities(
        names.toDF("source_name").distinct(), sources.register, sources.rules
    )
    revised = apply_revisions(
        star.aggregate_reported_quantities(sources.observations), latest_revisions
    )
    return star.filter_accepted(
        star.build_coffee_candidates(revised, resolution, countries)
    )


def publish_revisions(
    warehouse: Warehouse,
    revisions: DataFrame,
    register: DataFrame,
    rules: DataFrame,
    population: DataFrame,
) -> None:
    """Merge the revisions and refresh the marts in a single release.

    This also catches up on earlier merges that skipped population and marts, such as streaming
    merges, so all tables match a full rebuild.
    """
    with warehouse.release() as release:
        merge_revisions(release, revisions, register, rules)
        backfilled_keys = _add_missing_population(release, population)
        if release.notes.get(load.MARTS_FOLLOW_LOAD):
            _refresh_marts(release, _find_stale_keys(release, backfilled_keys))
            release.truncate(model.PENDING_KEYS)
        else:
            load.build_marts(release)


def merge_revisions(
    release: Release, revisions: DataFrame, register: DataFrame, rules: DataFrame
) -> None:
    """Merge revisions into the country dimension and the supply and demand fact table.

    New names are resolved first and their countries added to the dimension. Revisions for
    unresolved names, and country-years that now violate a constraint, are quarantined. Changed
    keys stay pending until :func:`publish_revisions` refreshes the marts.
    """
    incoming = revisions.filter(HAS_CELL_KEY).selectExpr(
        "*", "country_name AS source_name"
    )
    affected = materialize(_get_affected_years(incoming))
    decades = collect_partitions(model.APPLIED_REVISIONS, affected)
    known = release.read_with_rejects(model.NAMES)
    unseen = (
        affected.select("source_name")
        .distinct()
        .join(known, "source_name", "left_anti")
    )
    resolved = load.with_resolution_reject_reason(
        resolve_entities(unseen, register, rules)
    )
    new_names, _ = run_concurrently(
        release.spark,
        lambda: release.append_and_read(model.NAMES, resolved),
        lambda: _upsert_applied_revisions(release, incoming, decades),
    )

    names = release.read(model.NAMES)
    new_countries = new_names.join(build_crosswalk(known), "iso3", "left_anti")
    changed = join_country_key(affected.filter("is_loaded"), names).select(
        *model.FACT_COFFEE.key
    )
    keys, _ = run_concurrently(
        release.spark,
        lambda: release.append_and_read(model.PENDING_KEYS, changed.distinct()),
        lambda: release.append(
            model.DIM_COUNTRY, star.build_country_candidates(register, new_countries)
        ),
    )

    def quarantine_unresolved() -> None:
        rejected_names = release.read(model.NAMES.rejects).select(
            "source_name", "reason"
        )
        unresolved = incoming.join(rejected_names, "source_name").dropDuplicates(
            ["revision_id"]
        )
        release.create(model.UNRESOLVED_REVISIONS)
        existing = release.read(model.UNRESOLVED_REVISIONS)
        release.append(
            model.UNRESOLVED_REVISIONS, unresolved.join(existing, "revision_id", "anti")
        )

    run_concurrently(
        release.spark,
        lambda: _recompute_facts(release, keys, decades, names),
        quarantine_unresolved,
    )


def _get_affected_years(incoming: DataFrame) -> DataFrame:
    """Return distinct revised name-years, with ``is_loaded`` set if a loaded attribute is revised."""
    is_loaded = (
        f"any(attribute_description IN ({literals(model.MEASURES)})) AS is_loaded"
    )
    return incoming.groupBy(*model.REPORTED.key).agg(*exprs(is_loaded))


def _find_stale_keys(release: Release, backfilled_keys: DataFrame) -> DataFrame:
    """Return country-years whose mart rows are stale after a revision or population backfill.

    All facts for countries missing from the scorecard are already pending, so the fact lookup is
    needed only when a backfilled country is in the scorecard.
    """
    pending = release.read(model.PENDING_KEYS)
    if (
        release.read(model.MARKET_SCORECARD)
        .join(backfilled_keys, "iso3", "left_semi")
        .isEmpty()
    ):
        return pending
    facts = release.read(model.FACT_COFFEE).join(backfilled_keys, "iso3", "left_semi")
    return materialize(pending.union(facts.select(*pending.columns)))


def _add_missing_population(release: Release, population: DataFrame) -> DataFrame:
    """Backfill population for resolved countries that have none stored, and return their keys."""
    release.create(model.FACT_POPULATION)
    existing = release.read_with_rejects(model.FACT_POPULATION)
    missing = materialize(anti_join(release.read(model.NAMES), existing, "iso3"))
    population = semi_join(population, missing, "iso3")
    added = materialize(
        star.build_population_candidates(
            population, missing, release.read(model.DIM_COUNTRY)
        )
    )
    release.append(model.FACT_POPULATION, added)
    return added.select("iso3")


def _upsert_applied_revisions(
    release: Release, incoming: DataFrame, decades: set[int]
) -> None:
    """Upsert the latest revision for each cell.

    Files containing a revised cell are rewritten in a single aggregation, which preserves their
    other cells.
    """
    table = model.APPLIED_REVISIONS
    cell_keys = incoming.select(*model.CELL_KEY).distinct()
    affected = release.withdraw(table, release.locate(table, cell_keys, decades))
    release.append(table, get_latest_revisions(union_all([affected, incoming])))


def _recompute_facts(
    release: Release, keys: DataFrame, decades: set[int], names: DataFrame
) -> None:
    """Re-aggregate the given country-years over all their source names, revised or not."""
    name_years = keys.join(build_crosswalk(names), "iso3").select(*model.REPORTED.key)

    def read_affected_rows(table: Table, name_col: str) -> DataFrame:
        join_keys = [name_col, "market_year"]
        return release.read(table, decades).join(
            name_years.toDF(*join_keys), join_keys, "left_semi"
        )

    revised = apply_revisions(
        read_affected_rows(model.REPORTED, "source_name"),
        read_affected_rows(model.APPLIED_REVISIONS, "country_name"),
    )
    candidates = star.build_coffee_candidates(
        revised, names, release.read(model.DIM_COUNTRY)
    )
    _upsert_facts_and_totals(release, candidates, keys, decades)


def _upsert_facts_and_totals(
    release: Release, candidates: DataFrame, keys: DataFrame, decades: set[int]
) -> None:
    """Upsert facts for ``keys`` and update yearly totals, incrementally after the first merge."""
    fact_table = model.FACT_COFFEE
    totals_table = model.YEAR_TALLIES
    release.create(totals_table)
    if release.folders(totals_table):
        # A single scan finds both the files to rewrite and the values to subtract from the totals.
        required_cols = (
            "_file",
            "reason",
            "market_year",
            "domestic_consumption_kg",
            "production_kg",
        )
        new, old = run_concurrently(
            release.spark,
            lambda: materialize(candidates),
            lambda: materialize(
                release.locate(fact_table, keys, decades).select(*required_cols)
            ),
        )
        release.upsert(fact_table, new, keys, located=old)
        deltas = _to_signed_totals(star.filter_accepted(new), "+"), _to_signed_totals(
            star.filter_accepted(old), "-"
        )
        entries = union_all([release.read(totals_table), *deltas])
    else:
        release.upsert(fact_table, candidates, keys, decades)
        entries = _to_signed_totals(release.read(fact_table), "+")
    aggs = (f"sum({name}) AS {name}" for name in entries.drop("year").columns)
    release.replace(totals_table, entries.groupBy("year").agg(*exprs(*aggs)))


def _to_signed_totals(facts: DataFrame, sign: str) -> DataFrame:
    return facts.selectExpr(
        "market_year AS year",
        f"{sign}1L AS facts",
        f"{sign}bigint(domestic_consumption_kg IS NOT NULL) AS consumers",
        f"{sign}bigint(production_kg IS NOT NULL) AS producers",
        f"{sign}domestic_consumption_kg AS consumption_kg",
        f"{sign}production_kg AS production_kg",
    )


def refresh_global_trend(release: Release) -> None:
    """Refresh the global trend after a merge from the yearly totals, without scanning the facts."""
    years = release.read(model.YEAR_TALLIES).filter("facts > 0")
    totals = years.selectExpr(
        "year",
        "if(consumers > 0, consumption_kg, NULL) AS world_consumption_kg",
        "if(producers > 0, production_kg, NULL) AS world_production_kg",
    )
    release.replace(model.GLOBAL_TREND, totals)


def _refresh_marts(release: Release, keys: DataFrame) -> None:
    """Refresh the five marts, recomputing only the countries in the changed ``keys``.

    The scorecard's min-max bounds span all countries, so all its rows are rescored.
    """
    if not (decades := collect_partitions(model.FACT_COFFEE, keys)):
        return
    start_year = min(decades)
    countries = materialize(keys.select("iso3").distinct())

    def read_filtered_by_country(table: Table, how: str = "left_semi") -> DataFrame:
        return release.read(table).join(countries, "iso3", how)

    def upsert_growth() -> None:
        """Upsert growth from the first changed decade on. Revisions never affect earlier years."""
        mart = model.MARKET_GROWTH
        recomputed = marts.market_growth(read_filtered_by_country(model.FACT_COFFEE))
        updates = recomputed.filter(f"{mart.partition} >= {start_year}")
        release.upsert(
            mart, updates, countries, partitions=range(start_year, model.LAST_YEAR + 1)
        )

    def upsert_per_capita() -> None:
        """Upsert per-capita consumption for the revised years. Other years are unaffected."""
        mart = model.CONSUMPTION_PER_CAPITA
        revised = release.read(model.FACT_COFFEE, decades).join(
            keys, keys.columns, "left_semi"
        )
        updates = marts.consumption_per_capita(
            revised.join(release.read(model.DIM_COUNTRY), "iso3"),
            release.read(model.FACT_POPULATION).filter(f"year >= {start_year}"),
        )
        release.upsert(mart, updates, keys.toDF(*mart.key), decades)

    def refresh_per_capita_marts() -> None:
        upsert_per_capita()
        latest_metrics = materialize(
            marts.get_latest_metrics(
                read_filtered_by_country(model.CONSUMPTION_PER_CAPITA)
            )
        )
        unchanged = read_filtered_by_country(model.MARKET_SCORECARD, "left_anti").drop(
            *marts.SCORECARD_SCORES
        )
        scorecard = marts.market_scorecard(
            unchanged.unionByName(latest_metrics.select(*unchanged.columns))
        )
        growth = marts.per_capita_growth(latest_metrics)
        run_concurrently(
            release.spark,
            lambda: release.upsert(
                model.PER_CAPITA_GROWTH, growth, replacing=countries
            ),
            lambda: release.replace(model.MARKET_SCORECARD, scorecard),
        )

    run_concurrently(
        release.spark,
        refresh_per_capita_marts,
        upsert_growth,
        lambda: refresh_global_trend(release),
    )


def diff_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``change`` type and new measures for each country-year in either snapshot."""
    key = model.FACT_COFFEE.key
    measures = ", ".join(model.MEASURES.values())
    change_type = """
        CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'removed'
             WHEN old = new THEN 'unchanged' ELSE 'updated' END AS change"""
    return (
        before.selectExpr(*key, f"struct({measures}) AS old")
        .join(after.selectExpr(*key, f"struct({measures}) AS new"), list(key), "full")
        .selectExpr(*key, change_type, "new.*")
    )


def diff_scorecards(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new scorecard's metrics with each country's previous year and market size."""
    previous = before.selectExpr(
        "iso3", "latest_year AS previous_year", "market_size_kg AS previous_size_kg"
    )
    return after.drop("country_name", "continent").join(previous, "iso3", "left")
