"""Tests that the assertion suite reports exact counts without shuffling every source key."""

from decimal import Decimal

from marketpanel import model
from marketpanel.plans import assertions, star
from marketpanel.sources import tables
from marketpanel.sources.warehouse import Release
from tests.support import assert_rows, create_df, count_shuffle_rows

OBSERVATION_SCHEMA = "country_name string, market_year int, attribute_description string, value decimal(24,4)"
RULE_SCHEMA = "line_no long, source_name string, iso3 string, action string"


def run_suite(spark, warehouse, observation_rows, population_rows):
    """Run the suite on synthetic data where 'Alba' and 'Old Alba' share a key and B is rejected."""
    register_rows = [
        (1, "A", "Alba"),
        (1, "A", "Alba"),
        (2, "B", "Brea", "far too long"),
        (3, None),
    ]
    register_df = create_df(
        spark, f"line_no long, {model.DIM_COUNTRY.ddl}", register_rows
    )
    sources = star.Sources(
        create_df(spark, OBSERVATION_SCHEMA, observation_rows),
        register_df,
        create_df(spark, RULE_SCHEMA, [(1, "Old Alba", "A", "map")]),
        tables.parse_population_lines(
            create_df(
                spark, "country_code string, y2020 long, y2021 long", population_rows
            )
        ),
    )
    countries_df = star.filter_accepted(star.validate_register_entries(register_df))
    per_capita_df = create_df(spark, model.CONSUMPTION_PER_CAPITA.ddl, [])
    with warehouse.release() as release:
        suite = assertions.build_load_assertions(sources, countries_df, per_capita_df)
        assertions.run_assertions(release, suite)
    return warehouse.read(assertions.VERDICTS).drop("passed")


def test_counts_source_keys_without_full_shuffle(spark, warehouse, monkeypatch):
    shuffle_row_counts = []
    original_replace = Release.replace

    def spy_replace(release, table, df):
        if table is assertions.VERDICTS:
            shuffle_row_counts.append(count_shuffle_rows(df))
        original_replace(release, table, df)

    monkeypatch.setattr(Release, "replace", spy_replace)
    observation_rows = [
        ("Alba", year, f"Grade {n}") for year in range(2000, 2020) for n in range(500)
    ]
    results_df = run_suite(spark, warehouse, observation_rows, [("A", 1, 1)])
    assert_rows(
        results_df.filter("checked_count > 10000"), [("check_primary_keys", 10_005, 2)]
    )
    assert shuffle_row_counts[0] < len(observation_rows) / 10


def test_duplicate_and_null_keys_are_counted_once(spark, warehouse):
    observation_rows = [
        *[("Alba", 2020, "Production", Decimal(-1))] * 3,
        ("Old Alba", 2020, "Imports", Decimal(1)),
        ("Old Alba", 2021, "Grade 1", None),
        ("Brea", 1900, "Imports", None),
        *[("Alba", None, None, None)] * 2,
        *[(None, 2020, "Imports", Decimal(1))] * 2,
    ]
    population_rows = [("A", 1, 2), ("A", 1, None), ("A", -3, None), ("B", None, None)]
    population_rows += [("World", 9, None)] * 2 + [(None, 5, None)] * 2
    assert_rows(
        run_suite(spark, warehouse, observation_rows, population_rows),
        [
            ("unresolved_names_gate", 4, 1),
            ("check_primary_keys", 6 + 3 + 4, 3 + 2 + 3),
            ("check_required_fields", 3, 2),
            ("check_foreign_keys", 2 + 1, 1),
            ("check_value_ranges", 2 + 2, 2 + 1),
            ("alias_overlap_check", 3, 1),
            ("magnitude_check", 0, 0),
        ],
    )
