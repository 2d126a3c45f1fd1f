"""Tests that revision merges handle irregular feeds and avoid redundant table scans."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from marketpanel import model
from marketpanel.plans import load, revisions, star
from marketpanel.sources import tables
from tests.support import assert_rows, create_df, scanned_paths

OBSERVATION_SCHEMA = "country_name string, market_year int, attribute_description string, value decimal(24,4)"
DOMESTIC_CONSUMPTION = "Domestic Consumption"


@pytest.fixture
def sources(spark):
    """Synthetic sources where 'Alba' and 'Old Alba' share a key and 'Cora' has no observations."""
    observations = [
        ("Alba", 2020, 1),
        ("Old Alba", 2020, 2),
        ("Alba", 2021, 3),
        ("Brea", 2020, -4),
    ]
    register_rows = [(1, "A", "Alba"), (2, "B", "Brea"), (3, "C", "Cora")]
    rules_schema = "line_no long, source_name string, iso3 string, action string"
    wide_df = create_df(
        spark, "country_code string, y2020 long", [("A", 1000), ("B", 500), ("C", 100)]
    )
    return star.Sources(
        create_df(
            spark,
            OBSERVATION_SCHEMA,
            [
                (name, year, DOMESTIC_CONSUMPTION, Decimal(value))
                for name, year, value in observations
            ],
        ),
        create_df(spark, f"line_no long, {model.DIM_COUNTRY.ddl}", register_rows),
        create_df(spark, rules_schema, [(1, "Old Alba", "A", "map")]),
        tables.parse_population_lines(wide_df),
    )


def create_revision_feed(spark, *rows):
    """Build a feed from (id, name, year, value) rows. The id is also the day of publication."""
    revision_rows = [
        (
            name,
            year,
            DOMESTIC_CONSUMPTION,
            day,
            datetime(2025, 1, day),
            None if value is None else Decimal(value),
        )
        for day, name, year, value in rows
    ]
    return create_df(spark, model.APPLIED_REVISIONS.ddl, revision_rows)


def merge(warehouse, sources, *rows):
    with warehouse.release() as release:
        feed = create_revision_feed(warehouse.spark, *rows)
        revisions.merge_revisions(release, feed, sources.register, sources.rules)
        revisions.refresh_global_trend(release)
    trend = warehouse.read(model.GLOBAL_TREND)
    return trend.selectExpr("year", f"world_consumption_kg / {model.KG_PER_UNIT}")


@pytest.fixture
def loaded(warehouse, sources):
    with warehouse.release() as release:
        load.load_core(release, sources, facts=[model.FACT_COFFEE])
    return warehouse


def test_merge_scans_target_once_for_lookup_and_once_for_rewrite(
    spark, loaded, sources
):
    merge(loaded, sources, (1, "Alba", 2020, 10))
    with scanned_paths(spark) as paths:
        totals = merge(loaded, sources, (2, "Alba", 2020, 20))
    assert_rows(totals, [(2020, 22), (2021, 3)])
    assert sum("core/fact_coffee" in path for path in paths) == 2
    # The third scan reads the active revisions to recompute the totals.
    assert sum("staging/revisions" in path for path in paths) == 3


def test_totals_handle_duplicate_late_null_and_incomplete_revisions(loaded, sources):
    null_key_rows = [(1, None, 2020, 99), (2, "Alba", None, 99)]
    first_batch = [
        *null_key_rows,
        *[(9, "Alba", 2020, 10)] * 2,
        (3, "Alba", 2021, -1),
        (4, "Dora", 2020, 9),
    ]
    assert_rows(merge(loaded, sources, *first_batch), [(2020, 12)])
    assert_rows(merge(loaded, sources), [(2020, 12)])
    late_batch = [
        (5, "Alba", 2020, 99),
        (6, "Brea", 2020, 5),
        (7, "Cora", 1999, None),
        first_batch[-1],
    ]
    assert_rows(merge(loaded, sources, *late_batch), [(1999, 0), (2020, 17)])
    assert_rows(
        merge(loaded, sources, (10, "Alba", 2021, 7), (11, "Cora", 1999, -1)),
        [(2020, 17), (2021, 7)],
    )
    assert_rows(
        loaded.read(model.APPLIED_REVISIONS).select("revision_id"),
        [(4,), (6,), (9,), (10,), (11,)],
    )
    assert_rows(loaded.read(model.UNRESOLVED_REVISIONS).select("revision_id"), [(4,)])


def apply_revision_feed(warehouse, sources, feed):
    revisions.publish_revisions(
        warehouse, feed, sources.register, sources.rules, sources.population
    )
    return warehouse.read(model.CONSUMPTION_PER_CAPITA).select(
        "iso3", "year", "kg_per_capita"
    )


def test_refresh_does_not_rescan_feed_or_facts_for_affected_keys(
    spark, warehouse, sources, tmp_path
):
    feed_path = str(tmp_path / "feed")
    feed = create_revision_feed(
        spark, (1, "Alba", 2020, 8), (2, "Cora", 2020, 1), (3, "Dora", 2020, 1)
    )
    feed.write.parquet(feed_path)
    load.rebuild(warehouse, sources)
    with scanned_paths(spark) as paths:
        per_capita_df = apply_revision_feed(
            warehouse, sources, spark.read.parquet(feed_path)
        )
    assert_rows(
        per_capita_df, [("A", 2020, 600.0), ("A", 2021, None), ("C", 2020, 600.0)]
    )
    # One scan each for revised years, active revisions and revisions with unresolved names.
    assert sum(feed_path in path for path in paths) == 3
    # One scan each for the lookup, rewrite and aggregation, plus two for the marts.
    assert sum("core/fact_coffee" in path for path in paths) == 5


def test_late_arriving_population_updates_unrevised_years(spark, warehouse, sources):
    load.rebuild(
        warehouse, replace(sources, population=sources.population.filter("iso3 <> 'A'"))
    )
    feed = create_revision_feed(
        spark, (1, None, 2020, 9), (2, "Alba", None, 9), *[(3, "Brea", 2020, None)] * 2
    )
    expected = [("A", 2020, 180.0), ("A", 2021, None), ("B", 2020, 0.0)]
    assert_rows(apply_revision_feed(warehouse, sources, feed), expected)
    assert_rows(apply_revision_feed(warehouse, sources, feed.limit(0)), expected)
