"""End-to-end tests from CSV files to the market ranking, checked against hand-computed values."""

import pytest
from pyspark.errors import AnalysisException

from marketpanel import model
from marketpanel.plans import dashboard, deliveries, ranking
from marketpanel.plans.ranking import Strategy
from marketpanel.queries import names, profiling
from marketpanel.queries.markets import query_marts_by_floor
from tests.support import assert_rows, collect_sorted_rows
from tests.worked_example import FILES, write_delivery


@pytest.fixture(scope="module")
def warehouse_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("worked") / "ware house")


@pytest.fixture(scope="module")
def run(spark, warehouse_dir, tmp_path_factory):
    source_dir = write_delivery(tmp_path_factory.mktemp("worked") / "July delivery")
    return deliveries.rebuild_from_folder(spark, source_dir, warehouse_dir)


@pytest.fixture(scope="module")
def markets(run):
    read = run.edition.read
    return ranking.join_metrics(
        read(model.MARKET_SCORECARD), read(model.PER_CAPITA_GROWTH)
    )


def test_valid_delivery_is_published(run):
    assert collect_sorted_rows(run.report()) == [("published", 4, 16, 7, 4)]


def test_dimension_preserves_na_code_and_fills_missing_columns_with_null(run):
    assert collect_sorted_rows(run.edition.read(model.DIM_COUNTRY)) == [
        ("AAA", "Côte d'Alba", "AA", None, None),
        ("BBB", "Borea, Republic of", "NA", None, None),
        ("CCC", "Cedra", "CC", None, None),
        ("DDD", "Dorna", None, None, None),
    ]


def test_blank_measures_are_zero_missing_are_null_and_duplicates_are_summed(run):
    facts = run.edition.read(model.FACT_COFFEE).filter(
        "iso3 IN ('AAA', 'CCC') AND market_year > 2018"
    )
    columns = ("iso3", "market_year", "production_kg", "domestic_consumption_kg")
    assert collect_sorted_rows(facts.select(*columns)) == [
        ("AAA", 2019, None, 10_800_000),
        ("AAA", 2020, 0, 12_000_000),
        ("CCC", 2020, 30_000_000, 6_000_000),
    ]


def test_scorecard_looks_back_five_rows_from_latest_fact_year(run):
    doubling_cagr = 2**0.2 - 1
    assert_rows(
        run.edition.read(model.MARKET_SCORECARD).drop("country_name", "continent"),
        [
            (
                "AAA",
                2020,
                12_000_000,
                0.6,
                20_000_000,
                doubling_cagr,
                1 / 3,
                doubling_cagr,
                0.0,
            ),
            ("BBB", 2020, 19_200_000, 0.4, 48_000_000, 1.0, 11 / 15, 1.0, 1.0),
            ("CCC", 2020, 6_000_000, 0.2, 30_000_000, None, 0.0, 0.0, 5 / 14),
            ("DDD", 2021, 24_000_000, None, None, None, 1.0, 0.0, None),
        ],
    )


def test_per_capita_growth_looks_back_five_years_from_latest_non_null_value(run):
    assert_rows(
        run.edition.read(model.PER_CAPITA_GROWTH).drop("country_name", "continent"),
        [
            ("AAA", 20_000_000, 0.3, 0.6, 1.0),
            ("BBB", 48_000_000, 0.3, 0.4, 1 / 3),
            ("CCC", 30_000_000, 0.16, 0.2, 0.25),
            ("DDD", 5_000_000, None, 0.6, None),
        ],
    )


def test_global_totals_omit_excluded_trade_bloc(run):
    trend = run.edition.read(model.GLOBAL_TREND)
    assert collect_sorted_rows(trend.filter("year IN (2015, 2020)")) == [
        (2015, 22_800_000, None),
        (2020, 40_200_000, 30_000_000),
    ]
    chart_rows = dashboard.get_consumption_trend(trend, since=2019).collect()
    assert [(row.year, row.million_tonnes) for row in chart_rows] == [
        (2019, 0.03),
        (2020, 0.04),
        (2021, 0.02),
    ]


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (Strategy(), [(1, "BBB", 0.454), (2, "AAA", 0.45), (3, "CCC", 0.354)]),
        (Strategy(min_population=40_000_000), [(1, "BBB", 0.56)]),
        (Strategy(min_population=100_000_000), []),
        (Strategy(0, 0, 0, 0), [(1, "AAA", 0.0), (2, "BBB", 0.0), (3, "CCC", 0.0)]),
        (Strategy(0, 0.05, 0, 0), [(1, "CCC", 1.0), (2, "BBB", 0.5), (3, "AAA", 0.0)]),
    ],
)
def test_ranks_markets_by_strategy(markets, strategy, expected):
    assert_rows(
        ranking.rank_markets(markets, strategy).select("rank", "iso3", "composite"),
        expected,
    )


def test_weights_must_be_between_zero_and_one():
    with pytest.raises(ValueError, match="w_size"):
        Strategy(w_size=-0.1)


def test_market_landscape_reports_growth_percentage(markets):
    landscape = dashboard.market_landscape(markets).select("iso3", "growth_pct")
    assert_rows(landscape, [("AAA", 100.0), ("BBB", 33.3), ("CCC", 25.0)])


def test_mart_query_binds_parameters_and_propagates_errors(run):
    reader = dashboard.MartReader(run.edition)
    count_sql = (
        "SELECT count(*) FROM marts.consumption_per_capita WHERE country_name = :name"
    )
    assert collect_sorted_rows(reader.query(count_sql, name="Côte d'Alba")) == [(6,)]
    assert collect_sorted_rows(reader.query(count_sql, name="' OR ''='")) == [(0,)]
    with pytest.raises(AnalysisException):
        reader.query("SELECT * FROM core.fact_coffee")


def test_mart_reader_is_isolated_and_does_not_modify_catalog(spark, run, odd_dir):
    reader = dashboard.MartReader(run.edition)
    assert query_marts_by_floor(spark, str(odd_dir)).count() > 4
    count_sql = """SELECT count(market_scorecard.iso3), 'marts.global_trend', -- marts' own
                (SELECT count(*) FROM `marts`.`global_trend`) FROM MARTS.market_scorecard"""
    assert collect_sorted_rows(reader.query(count_sql)) == [
        (4, "marts.global_trend", 8)
    ]
    assert not spark.catalog.databaseExists("marts")


def test_load_persists_reconciliation_even_if_name_validation_fails(spark, tmp_path):
    def rebuild_and_get_report(**changed_files) -> list[tuple]:
        source_dir = write_delivery(tmp_path / "files", **changed_files)
        deliveries.rebuild_from_folder(spark, source_dir, f"{tmp_path}/warehouse")
        return collect_sorted_rows(
            deliveries.read_reconciliations(spark, f"{tmp_path}/warehouse").drop(
                "delivery"
            )
        )

    assert rebuild_and_get_report(
        overrides=[*FILES["overrides"], "Cedra (North),ZZZ,map,"]
    ) == [
        ("exact", None, 3, None, False),
        ("excluded", "Trade Bloc", 1, None, False),
        ("invalid_override", "Cedra (North)", 1, "ZZZ", False),
        ("override", None, 1, None, False),
    ]
    assert rebuild_and_get_report() == [
        ("exact", None, 3, None, True),
        ("excluded", "Trade Bloc", 1, None, True),
        ("override", None, 2, None, True),
    ]


def test_converted_delivery_can_be_profiled_and_preserves_file_order(spark, tmp_path):
    source_dir = write_delivery(tmp_path / "files")
    for file_no, key in ((10, "LATER"), (9, "EARLY")):
        (tmp_path / "files" / f"codes-{file_no}.csv").write_text(
            f"label_en;iso3code\nCEDRA;{key}"
        )
    deliveries.convert_delivery(spark, source_dir, str(tmp_path))
    assert ("Cedra", "LATER", "exact") in collect_sorted_rows(
        names.resolve_countries(spark, str(tmp_path))
    )
    assert dict(
        collect_sorted_rows(profiling.profile_report(spark, str(tmp_path)))
    ) == {
        "observation_rows": 21,
        "population_rows": 6,
        "code_rows": 7,
        "names": 6,
        "units": 1,
        "attributes": 3,
        "first_year": 2014,
        "last_year": 2021,
        "code_pairs": 8,
        "code_pairs_correct": 1,
        "name_hits": 3,
        "aggregate_rows": 1,
    }


# Synthetic failure cases: (source, appended line or replacement contents, outcome, finding).
INVALID_DELIVERY_CASES = {
    "no rule file": ("overrides", None, "bad_header", "missing_file"),
    "no key column": ("codes", ["ALPHA 3;LABEL EN"], "bad_header", "iso3"),
    "stray quote": (
        "observations",
        'AA,Ce"dra,2020,Imports,,1',
        "malformed",
        "quoting",
    ),
    "unknown name": (
        "observations",
        "AT,Atlantis,2020,Imports,,1",
        "unresolved",
        "Atlantis",
    ),
    "unlisted target": ("overrides", "Cedra (North),ZZZ,map,", "unresolved", "ZZZ"),
    "early year": (
        "observations",
        "CC,Cedra,1959,Imports,,1",
        "constraint",
        "year_range",
    ),
    "repeated line": ("population", "Alba,AAA,20000000,,,", "constraint", "spare_copy"),
}


def test_invalid_delivery_reports_cause_and_leaves_warehouse_unchanged(
    spark, run, warehouse_dir, tmp_path
):
    source_dirs = [
        write_delivery(
            tmp_path / name,
            **{
                source: (
                    [*FILES[source], content] if isinstance(content, str) else content
                )
            },
        )
        for name, (source, content, _, _) in INVALID_DELIVERY_CASES.items()
    ]
    *failed_runs, valid_rerun = deliveries.rebuild_from_folders(
        spark, [*source_dirs, write_delivery(tmp_path / "again")], warehouse_dir
    )
    for failed_run, (_, _, outcome, finding) in zip(
        failed_runs, INVALID_DELIVERY_CASES.values(), strict=True
    ):
        assert failed_run.outcome == outcome
        assert (
            finding in collect_sorted_rows(spark.read.parquet(failed_run.findings))[0]
        )
        assert failed_run.edition.number == run.edition.number
    assert valid_rerun.outcome == "published"
    for table in (*model.CORE, *model.MARTS):
        assert collect_sorted_rows(
            valid_rerun.edition.read(table)
        ) == collect_sorted_rows(run.edition.read(table))
