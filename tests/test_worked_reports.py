"""Test the data quality, trend and sensitivity jobs against hand-calculated results.

The synthetic dataset has five countries. Quantities are in thousands of bags, and ``KG`` is the
weight of one such unit. In 2020, kg per capita is 1.2 in Alba, 0.6 in Borea and 0.3 in Cedra.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal

import pytest

from marketpanel import model
from marketpanel.operators.constraints import CheckFailedError
from marketpanel.plans import assertions, profile
from marketpanel.plans.ranking import Strategy
from marketpanel.queries.catalog import discover_jobs
from marketpanel.sources import tables
from tests.odd_tables import SCHEMAS, write_tables
from tests.support import assert_rows, collect_sorted_rows

KG, M = model.KG_PER_UNIT, 1_000_000
DOMESTIC_CONSUMPTION = "Domestic Consumption"

OBSERVATIONS = [
    *[
        ("Alba", 2015, DOMESTIC_CONSUMPTION, 200),
        ("Alba", 2020, DOMESTIC_CONSUMPTION, 400),
        ("Alba", 2020, "Imports", 500),
    ],
    *[
        ("Alba", 2020, "Exports", 100),
        ("Borea", 2015, DOMESTIC_CONSUMPTION, 500),
        ("Borea", 2020, DOMESTIC_CONSUMPTION, 600),
    ],
    *[("Borea", 2020, "Production", 900), ("Borea", 2020, "Arabica Production", 800)],
    *[
        ("Cedra", 2015, DOMESTIC_CONSUMPTION, 120),
        ("Cedra (North)", 2015, DOMESTIC_CONSUMPTION, 40),
        ("Cedra", 2020, DOMESTIC_CONSUMPTION, 150),
    ],
    *[
        ("Cedra", 2020, DOMESTIC_CONSUMPTION, 50),
        ("Cedra", 2020, "Production", 300),
        ("Cedra", 1959, DOMESTIC_CONSUMPTION, 7),
    ],
    *[
        ("Dorna", 2018, DOMESTIC_CONSUMPTION, 1),
        ("Dorna", 2019, DOMESTIC_CONSUMPTION, 64),
        ("Dorna", 2020, DOMESTIC_CONSUMPTION, 1),
    ],
    *[
        ("Elmar", 2020, DOMESTIC_CONSUMPTION, 9),
        ("Bloc", 2020, DOMESTIC_CONSUMPTION, 700),
        ("Boreo", 2020, DOMESTIC_CONSUMPTION, 90),
    ],
]
REGISTER = [
    *[
        ("AA", "OLD", "Alba", "West"),
        ("AA", "AAA", "Alba", "West"),
        ("BB", "BBB", "Borea", "West"),
    ],
    *[
        ("CC", "CCC", "Cedra", "East"),
        ("DD", "DDD", "Dorna", "East"),
        ("TOOLONG", "EEE", "Elmar"),
    ],
]
RULES = [
    ("Cedra (North)", "CCC", "map"),
    ("Bloc", None, "exclude"),
    ("Nowhere", "ZZZ", "map"),
]
POPULATION = {"AAA": (20, 20), "BBB": (50, 60), "CCC": (40, 40), "WLD": (110, 120)}
STRATEGIES = {1: (1, 0, 0, 0), 2: (0, 0, 1, 0)}

# Growth, headroom, size and population scores. Size is min-max scaled from 1 (Dorna) to 600 (Borea).
SCORES = {
    "AAA": (1.0, 0.0, 399 / 599, 0.0),
    "BBB": (0.0, 2 / 3, 1.0, 1.0),
    "CCC": (0.25, 1.0, 199 / 599, 0.5),
}

# Each case is (job name, row filter, columns to compare, expected rows).
EXPECTED = [
    (
        "check_primary_keys",
        "true",
        "entity year attribute row_count",
        [("Cedra", 2020, DOMESTIC_CONSUMPTION, 2)],
    ),
    ("check_foreign_keys", "true", "*", [("fact_coffee", "EEE", 1, 2020, 2020)]),
    ("check_required_fields", "true", "*", [(6, "iso2_too_long", "TOOLONG")]),
    (
        "check_value_ranges",
        "true",
        "*",
        [("fact_coffee", "CCC", 1959, "year_range", 1959)],
    ),
    (
        "row_accounting",
        "row_count > 0",
        "*",
        [
            *[
                ("excluded", 1, 700 * KG),
                ("unresolved", 1, 90 * KG),
                ("rejected", 2, 16 * KG),
            ],
            *[("other_attribute", 1, 800 * KG), ("loaded", 15, 3926 * KG)],
        ],
    ),
    (
        "excluded_share",
        "market_year = 2020",
        "*",
        [(2020, 1210 * KG, 700 * KG, 90 * KG, 0.395)],
    ),
    ("magnitude_check", "year = 2020", "kg_per_person is_plausible", [(0.6, True)]),
    ("unit_slips", "true", "iso3 market_year ratio", [("DDD", 2019, 64.0)]),
    ("foreign_units", "true", "*", [("DDD", 2019, "TONNES", 1, 64 * KG)]),
    ("component_totals_check", "true", "*", [("Borea", 2020, 900, 800, 100)]),
    (
        "supply_balance_check",
        "market_year = 2020",
        "iso3 gap_kg missing_measures",
        [("BBB", -300 * KG, 4), ("CCC", -100 * KG, 4), ("DDD", KG, 5)],
    ),
    (
        "year_gaps",
        "true",
        "iso3 first_missing missing_years",
        [(iso3, 2016, 4) for iso3 in SCORES],
    ),
    (
        "run_assertion_suite",
        "true",
        "check_name checked_count failed_count",
        [
            *[("unresolved_names_gate", 8, 1), ("check_primary_keys", 19 + 6 + 8, 1)],
            *[("check_required_fields", 6, 1), ("check_foreign_keys", 5 + 3, 1)],
            *[("check_value_ranges", 11 + 6, 1), ("alias_overlap_check", 11, 1)],
            ("magnitude_check", 2, 0),
        ],
    ),
    (
        "calendar_cagr",
        "calendar_cagr > 0.1",
        "iso3 calendar_cagr",
        [("AAA", 2**0.2 - 1)],
    ),
    (
        "growth_decomposition",
        "true",
        "iso3 population_effect_kg adoption_effect_kg",
        [("AAA", 0.0, 12e6), ("BBB", 6e6, 0.0), ("CCC", 0.0, 2.4e6)],
    ),
    (
        "missing_population_estimates",
        "true",
        "iso3 year known_population is_latest",
        [("DDD", year, None, year == 2020) for year in (2018, 2019, 2020)],
    ),
    (
        "import_dependence",
        "import_ratio > 0",
        "*",
        [("AAA", 2020, 400 * KG, 1.25, 1.0)],
    ),
    (
        "supply_concentration",
        "true",
        "*",
        [(2020, 2, 1200 * KG, "BBB", "CCC", 1.0, 0.625)],
    ),
    (
        "continent_trend",
        "year = 2020",
        "continent country_count world_share kg_per_capita",
        [("West", 2, 1000 / 1201, 0.75), ("East", 2, 201 / 1201, 0.3)],
    ),
    ("consumption_trend_fit", "true", "*", [("DDD", 3, 2020, 1.0, 4.0 * KG)]),
    (
        "undominated_markets",
        "true",
        "*",
        [(iso3, *scores) for iso3, scores in SCORES.items()],
    ),
    ("rank_by_strategy", "rank = 2", "strategy_id iso3", [(1, "CCC"), (2, "AAA")]),
    (
        "rank_stability",
        "true",
        "iso3 mean_rank",
        [("AAA", 1.5), ("BBB", 2.0), ("CCC", 2.5)],
    ),
    (
        "hedged_shortlist",
        "true",
        "role iso3 growth_fit",
        [("size", "BBB", 0.0), ("growth", "AAA", 1.0), ("anchor", "CCC", 0.25)],
    ),
    (
        "scorecard_backtest",
        "true",
        "rank iso3 composite later_growth cohort_median_growth",
        [
            (1, "CCC", 0.4, 0.25, 0.25),
            (2, "BBB", 0.3, 0.0, 0.25),
            (3, "AAA", 0.3 / 17, 1.0, 0.25),
        ],
    ),
    (
        "rank_history",
        "as_of_year = 2020",
        "rank iso3",
        [(1, "CCC"), (2, "BBB"), (3, "AAA")],
    ),
    (
        "rank_changes_after_revisions",
        "true",
        "iso3 rank_before rank_after",
        [("AAA", 3, 1), ("BBB", 2, 2), ("CCC", 1, 3)],
    ),
    (
        "trace_names_to_ranking",
        "true",
        "source_name fate rank",
        [
            *[("Alba", "ranked", 3), ("Borea", "ranked", 2), ("Cedra", "ranked", 1)],
            *[("Cedra (North)", "ranked", 1), ("Dorna", "no_population", None)],
            *[("Elmar", "rejected_country", None), ("Bloc", "excluded", None)],
            ("Boreo", "unresolved", None),
        ],
    ),
    ("reconciliation_report", "true", "*", [(8, 5, 1, 1, 1, False)]),
    ("excluded_names", "true", "*", [("Bloc", 1)]),
    ("ambiguous_names", "true", "*", [("Alba", "AAA", 2, 2, 4)]),
    ("invalid_overrides", "true", "*", [(3, "Nowhere", "ZZZ")]),
    (
        "override_rule_audit",
        "line_no > 1",
        "line_no effect",
        [(2, "excludes"), (3, "unused")],
    ),
    ("suggest_overrides", "true", "*", [("Boreo", 1, "BBB", "Borea", 1)]),
    (
        "preview_draft_rules",
        "true",
        "*",
        [("Boreo", "BBB", "override", 1, 1, 2, 2, 90 * KG)],
    ),
    ("name_lineages", "lineage = 'Borea'", "source_name", [("Borea",), ("Boreo",)]),
    ("alias_overlap_check", "true", "iso3 market_year name_count", [("CCC", 2015, 2)]),
    ("alias_year_spans", "true", "stem first_year", [("Cedra", 1959), ("Cedra", 2015)]),
    ("code_set_differences", "side = 'population_only'", "code", [("WLD",)]),
    (
        "attribute_catalog",
        "NOT is_loaded",
        "attribute_description",
        [("Arabica Production",)],
    ),
]


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory) -> str:
    timestamp = datetime(2025, 1, 1)
    unit_by_value = defaultdict(lambda: model.UNIT, {64: "TONNES"})
    rows_by_table = {
        tables.OBSERVATIONS: [
            (
                "AA" if name == "Alba" else name[:2],
                name,
                year,
                attribute,
                unit_by_value[value],
                Decimal(value),
            )
            for name, year, attribute, value in OBSERVATIONS
        ],
        tables.REGISTER: [(line_no, *row) for line_no, row in enumerate(REGISTER, 1)],
        tables.RULES: [(line_no, *row) for line_no, row in enumerate(RULES, 1)],
        tables.POPULATION: [
            (code, code, y2015 * M, y2020 * M)
            for code, (y2015, y2020) in POPULATION.items()
        ],
        tables.REVISIONS: [
            (1, timestamp, timestamp, "Alba", 2020, DOMESTIC_CONSUMPTION, Decimal(600))
        ],
        tables.STRATEGIES: [
            (strategy_id, None, *map(Decimal, weights), 5 * M)
            for strategy_id, weights in STRATEGIES.items()
        ],
    }
    schema_overrides = {
        tables.POPULATION: "country_name string, country_code string, y2015 int, y2020 int"
    }
    return str(
        write_tables(
            tmp_path_factory.mktemp("world"), rows_by_table, SCHEMAS | schema_overrides
        )
    )


@pytest.fixture(scope="module")
def results(spark, world):
    """Yield a comparison future per job. They run concurrently because small jobs mostly wait."""

    def assert_job_output(job_name, condition, columns, expected_rows):
        assert_rows(
            discover_jobs()[job_name](spark, world)
            .filter(condition)
            .select(columns.split()),
            expected_rows,
        )

    with ThreadPoolExecutor(6) as pool:
        yield {case[0]: pool.submit(assert_job_output, *case) for case in EXPECTED}


@pytest.mark.parametrize("name", [case[0] for case in EXPECTED])
def test_job_output_matches_expected_rows(results, name):
    results[name].result()


def test_profile_report_writes_detail_rows(spark, world, warehouse):
    discover_jobs()["profile_report"](spark, world, warehouse.root.uri)
    assert collect_sorted_rows(warehouse.read(profile.AGGREGATE_ROWS)) == [
        ("WLD", "WLD")
    ]
    assert collect_sorted_rows(warehouse.read(profile.MISSED_NAMES)) == [
        ("Bloc", "bloc"),
        ("Boreo", "boreo"),
        ("Cedra (North)", "cedra north"),
    ]
    mismatched_names = {
        row.country_name for row in warehouse.read(profile.WRONG_CODE_MATCHES).collect()
    }
    assert mismatched_names == {name for name, *_ in OBSERVATIONS} - {"Alba"}


def test_strict_suite_writes_all_violations_before_raising(spark, world, warehouse):
    with pytest.raises(CheckFailedError, match="assertions"):
        discover_jobs()["run_assertion_suite"](
            spark, world, warehouse.root.uri, strict=True
        )
    violations = dict(
        collect_sorted_rows(warehouse.read(assertions.VIOLATIONS).drop("unit"))
    )
    assert (
        len(violations) == 6
        and '"found":"TOOLONG"' in violations["check_required_fields"]
    )


def test_jobs_accept_custom_pattern_and_strategy(spark, world):
    spans_df = discover_jobs()["name_spans_by_pattern"](spark, world, r"^Dor|\(N")
    assert collect_sorted_rows(spans_df) == [
        ("Cedra (North)", 2015, 2015),
        ("Dorna", 2018, 2020),
    ]
    trace_df = discover_jobs()["trace_names_to_ranking"](
        spark, world, Strategy(0, 0, 1, 0, 30 * M)
    )
    assert collect_sorted_rows(
        trace_df.filter("iso3 < 'C'").select("fate", "rank")
    ) == [
        ("below_floor", None),
        ("ranked", 1),
    ]
